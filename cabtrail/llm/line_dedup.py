"""Removes lines that repeat, up to a few edits, across documents.

Lines may differ by ``EDITS`` edits, and longer ones by one edit in every
``CHARS_PER_EDIT`` characters.  Two lines within ``EDITS`` edits of each other
share at least one of ``EDITS + 1`` equal segments, shifted by no more than the
edits allow.  Each line is indexed under its segments and probes the places
where a line of equal or slightly smaller length could hold the same segment.
Lines that may differ by more would need too many segments; they also meet
under bands of MinHash values of their short character runs, and from
``SEGMENT_CHARS`` characters on these find close lines as surely as segments.
Lines that meet are compared by banded bit-parallel edit distance, many pairs at
once.  The first of several near-equal lines stays, and every line that goes is
within the allowed edits of one that stays.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.arrow import quoted, small_batches
from cabtrail.llm.components import connected_components, deal_families, stored
from cabtrail.llm.expressions import let
from cabtrail.llm.words import mixed

EDITS = 2
CHARS_PER_EDIT = 30
# Lines from this length on can be near-equal to one that allows more than EDITS edits.
BANDED_CHARS = (CHARS_PER_EDIT - 1) * (EDITS + 1)
# From this length on, two lines within EDITS edits share no band once in 100,000 times.
SEGMENT_CHARS = 200
RUN_CHARS = 8
# One run in so many counts, chosen by its hash; a power of two.
RUN_SAMPLE = 2
# Each band reads one minimum of every row of a grid, and each minimum serves in BAND_TURNS bands.
BAND_WIDTH = 3
BAND_GRID = 10
BAND_TURNS = 2
BANDS = BAND_GRID * BAND_TURNS
# Shorter lines always stay: a few edits would turn many of them into others.
LEAST_CHARS = 20
# Two documents with this share of characters in common lines are copies, which document dedup surely finds.
COPY_LIKENESS = 0.8
BLOCK_CHARS = 4_000_000
# Small blocks are compared together, up to about so many characters.
BATCH_CHARS = 400_000
# Under one key, each line is tested against so many that follow it in order of length.  The more
# lines there are, the more share a key by chance; those past the window are linked untested.
MEETING_WINDOW = 128
_SHAPE_GROUPS = 8
_SHAPE_BITS = 6
_SHAPE_MASK = (1 << _SHAPE_GROUPS * _SHAPE_BITS) - 1
_FILTER_WORDS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEEN_LINES = 500_000
_ROUNDS = 12
# Below this number, pairs are compared faster one by one.
_MANY_PAIRS = 48


class _Powers:
    """Powers of the hash base and of its inverse, as long as the longest buffer so far."""

    def __init__(self):
        self.up = self.down = np.zeros(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            ones = np.ones(1, dtype=np.uint64)
            self.up = np.concatenate([ones, np.cumprod(np.full(n, _BASE, dtype=np.uint64))])
            self.down = np.concatenate([ones, np.cumprod(np.full(n, _INVERSE, dtype=np.uint64))])
        return self.up, self.down


_powers = _Powers()


class HashedLines:
    """The lines of some texts without outer white space, with hashes of any of their parts."""

    def __init__(self, texts: list[str | None]):
        self.lines = [[line.strip() for line in (t or "").split("\n")] for t in texts]
        flat = [line for lines in self.lines for line in lines]
        self.text = np.repeat(np.arange(len(texts)), [len(lines) for lines in self.lines])
        self.number = np.concatenate([np.arange(len(lines)) for lines in self.lines]) if texts else np.zeros(0, np.int64)
        self.length = np.array([len(line) for line in flat], dtype=np.int64)
        self.start = np.concatenate([[0], np.cumsum(self.length)[:-1]]) if flat else np.zeros(0, np.int64)
        self.flat = flat
        self.codes = codes = np.frombuffer("".join(flat).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        up, self._down = _powers.upto(len(codes) + 1)
        values = mixed(codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)]
        self._sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values)])

    @functools.cached_property
    def pairs(self) -> np.ndarray:
        """How often each line has pairs of neighbouring characters, in 256 groups; an edit changes the counts by four at most."""
        group = (self.codes[:-1] * np.uint32(31) + self.codes[1:]) * np.uint32(0x9E3779B1) >> np.uint32(24)
        line = np.repeat(np.arange(len(self.length)), self.length)
        inner = line[1:] == line[:-1]
        return np.bincount(line[1:][inner] * 256 + group[inner], minlength=256 * len(self.length)).reshape(-1, 256).astype(np.int16)

    @functools.cached_property
    def shapes(self) -> np.ndarray:
        """Each line's length, in the upper 16 bits, and how many characters it has of each of eight groups; see ``may_be_near``."""
        sums = np.concatenate([np.zeros(1, np.int64), np.cumsum((np.int64(1) << np.arange(_SHAPE_GROUPS) * _SHAPE_BITS)[self.codes % _SHAPE_GROUPS])])
        counts = (sums[self.start + self.length] - sums[self.start]) & _SHAPE_MASK
        return np.minimum(self.length, (1 << 15) - 1) << 48 | counts

    def runs(self, line: np.ndarray, width: int, sample: int) -> tuple[np.ndarray, np.ndarray]:
        """Sampled hashes of the runs of ``width`` characters in the given lines, and the index in ``line`` of each."""
        count = max(0, len(self._sums) - width)
        # Where a run may start: the index of its line, or -1.
        place = np.full((len(self.length), 2), -1, dtype=np.int32)
        place[line, 0] = np.arange(len(line))
        tail = np.minimum(self.length, width - 1)
        owner = np.repeat(place.ravel(), np.stack([self.length - tail, tail], axis=1).ravel())[:count]
        codes = mixed((self._sums[width:] - self._sums[:count]) * self._down[:count])
        chosen = np.flatnonzero((codes & np.uint64(sample - 1) == 0) & (owner >= 0))
        return codes[chosen], owner[chosen]

    def long_lines(self) -> tuple[np.ndarray, np.ndarray]:
        """The lines of at least ``LEAST_CHARS`` characters, and the hash of each."""
        long = np.flatnonzero(self.length >= LEAST_CHARS)
        return long, self.part(long, np.zeros(len(long), np.int64), self.length[long]).view(np.int64)

    def part(self, line: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of characters ``start`` to ``end`` of each line."""
        first = self.start[line]
        return mixed(self.span(first + start, first + end))

    def span(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the characters between two places in the joined lines."""
        return (self._sums[last] - self._sums[first]) * self._down[first]


def segment_keys(hashed: HashedLines, line: np.ndarray, edits: int = EDITS) -> np.ndarray:
    """One row of keys per line: its own segments, then the probes for shorter lines or shifted segments.

    For a line ``d`` characters shorter, segment ``i`` can only start where the
    edits before it and those after it both account for the shift.
    """
    length, keys = hashed.length[line], []
    for d in range(edits + 1):
        indexed = length - d
        for i in range(edits + 1):
            start, end = i * indexed // (edits + 1), (i + 1) * indexed // (edits + 1)
            for shift in range(max(-i, d - (edits - i)), min(i, d + (edits - i)) + 1):
                valid = (start + shift >= 0) & (end + shift <= length)
                at = np.where(valid, start + shift, start)
                part = hashed.part(line, at, at + end - start)
                keys.append(mixed(part + indexed.astype(np.uint64) * np.uint64(8 * (edits + 1)) + np.uint64(i)))
    return np.stack(keys, axis=1)


def allowed_edits(length: int) -> int:
    """Edits that still leave two lines near-equal, by the length of the longer one."""
    return max(EDITS, length // CHARS_PER_EDIT)


_SALTS = mixed(np.arange(1, 2 * BAND_GRID * BAND_WIDTH + 1, dtype=np.uint64)).astype(np.uint32).reshape(-1, 2)


def band_keys(hashed: HashedLines, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which long lines meet others of similar content.

    Gives the positions in ``line`` of the lines that have such keys, and one
    row of keys each.
    """
    at = np.flatnonzero(hashed.length[line] >= BANDED_CHARS)
    codes, owner = hashed.runs(line[at], RUN_CHARS, RUN_SAMPLE)
    if not len(codes):
        return at[:0], np.zeros((0, BANDS), np.uint64)
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    at = at[owner[first]]
    codes = (codes >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat((codes ^ a) * (b | np.uint32(1)), first) for a, b in _SALTS], axis=1).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(at), BANDS))
    turn, place = np.divmod(np.arange(BANDS), BAND_GRID)
    for row in range(BAND_WIDTH):
        keys = mixed(keys * np.uint64(_BASE) + least[:, row * BAND_GRID + (place + row * turn) % BAND_GRID])
    return at, keys


def meeting_keys(hashed: HashedLines, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the given lines, and the position in ``line`` of each key's owner, in order.

    Lines within ``EDITS`` edits share a key, and long ones with more edits
    nearly always.
    """
    short = np.flatnonzero(hashed.length[line] < SEGMENT_CHARS)
    long, bands = band_keys(hashed, line)
    segments = segment_keys(hashed, line[short])
    keys = np.concatenate([segments.ravel(), bands.ravel()])
    owner = np.concatenate([np.repeat(short, segments.shape[1]), np.repeat(long, BANDS)])
    order = np.argsort(owner, kind="stable")
    return keys[order].view(np.int64), owner[order]


def _common_start(a: str, b: str) -> int:
    """Length of the longest common start, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, edits: int = EDITS) -> bool:
    """Whether at most ``edits`` insertions, deletions or substitutions turn ``a`` into ``b``.

    Equal ends are cut off first.  Then one bit stands for each diagonal of the
    band that a short enough path can use, and each character of the shorter
    text moves the band on by one.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > edits:
        return False
    start = _common_start(a, b)
    a, b = a[start:], b[start:]
    end = _common_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    if len(a) <= edits:
        return True
    width = 2 * edits + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    rises, falls = full ^ ((1 << edits) - 1), 0
    score, last = edits, top
    places: dict[str, int] = {}
    for i, c in enumerate(a, edits):
        places[c] = places.get(c, 0) | 1 << i
    for j, c in enumerate(b):
        match = places.get(c, 0) >> j & full
        straight = ((((match & rises) + rises) ^ rises) | match | falls) & full
        right, left = falls | (full & ~(straight | rises)), straight & rises
        if j + edits < len(a):
            score += not straight & top
        else:
            last >>= 1
            score += bool(right & last) - bool(left & last)
        # The rest of the last row can take off no more than this.
        if score > 2 * edits + len(b) - len(a):
            return False
        straight >>= 1
        rises, falls = left | (full & ~(straight | right)), straight & right
    return score <= edits


def _shared(hashed: HashedLines, a: np.ndarray, b: np.ndarray, most: np.ndarray, backwards: bool) -> np.ndarray:
    """How many characters agree from places ``a`` and ``b`` on, or before them, by halving."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        if backwards:
            same = hashed.span(a - middle, a) == hashed.span(b - middle, b)
        else:
            same = hashed.span(a, a + middle) == hashed.span(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def near_pairs(hashed: HashedLines, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each pair of lines is near-equal: ``within_edits`` for many pairs at once.

    Every pair has one 64-bit number for its band.  The few pairs that are left
    at the end, or that allow more than 31 edits, are compared one by one.
    """
    swap = hashed.length[a] < hashed.length[b]
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    edits = np.maximum(EDITS, hashed.length[a] // CHARS_PER_EDIT)
    near = np.zeros(len(a), dtype=bool)
    at = np.flatnonzero(hashed.length[a] - hashed.length[b] <= edits)
    at = at[np.abs(hashed.pairs[a[at]] - hashed.pairs[b[at]]).sum(axis=1) <= 4 * edits[at]]
    if not len(at):
        return near
    x, y, nx, ny = hashed.start[a[at]], hashed.start[b[at]], hashed.length[a[at]], hashed.length[b[at]]
    head = _shared(hashed, x, y, ny, backwards=False)
    tail = _shared(hashed, x + nx, y + ny, ny - head, backwards=True)
    x, y, nx, ny = x + head, y + head, nx - head - tail, ny - head - tail
    near[at] = nx <= edits[at]
    rest = (nx > edits[at]) & (ny > 0)
    for least, most in ((0, 4), (4, 12), (12, 31), (31, np.inf)):
        part = np.flatnonzero(rest & (edits[at] > least) & (edits[at] <= most))
        near[at[part]] = _banded(hashed.codes, x[part], y[part], nx[part], ny[part], edits[at[part]])
    return near


def _banded(codes: np.ndarray, x: np.ndarray, y: np.ndarray, nx: np.ndarray, ny: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """Whether ``nx`` characters from ``x`` on turn into ``ny`` from ``y`` on; see ``within_edits`` for the steps."""
    near = np.zeros(len(x), dtype=bool)
    one, at, j = np.uint64(1), np.arange(len(x)), 0
    if len(at) >= _MANY_PAIRS and edits.max() <= 31:
        wide = edits.astype(np.uint64)
        full, top = (one << (wide + wide + one)) - one, one << (wide + wide)
        last, rises, falls, score = top, full ^ ((one << wide) - one), np.zeros_like(full), edits
        places = np.arange(2 * int(edits.max()) + 1)
        bits = one << places.astype(np.uint64)
        while len(at) >= _MANY_PAIRS:
            e, n = edits[at], nx[at]
            place = places + (j - e)[:, None]
            inside = (place >= 0) & (place < n[:, None])
            equal = codes[np.where(inside, place + x[at, None], 0)] == codes[y[at] + j][:, None]
            match = ((equal & inside) * bits).sum(axis=1, dtype=np.uint64) & full
            straight = ((((match & rises) + rises) ^ rises) | match | falls) & full
            right, left = falls | (full & ~(straight | rises)), straight & rises
            within = j + e < n
            last = np.where(within, last, last >> one)
            down = (right & last != 0).astype(np.int64) - (left & last != 0)
            score = score + np.where(within, straight & top == 0, down)
            straight >>= one
            rises, falls = left | (full & ~(straight | right)), straight & right
            j += 1
            done = j >= ny[at]
            near[at[done]] = (score <= e)[done]
            # The rest of the last row can take off no more than this.
            stay = ~done & (score <= 2 * e + ny[at] - n)
            if not stay.all():
                at, full, top, last, rises, falls, score = (v[stay] for v in (at, full, top, last, rises, falls, score))
    text = lambda first, size: codes[first : first + size].tobytes().decode("utf-32-le", "surrogatepass")
    for k in at.tolist():
        near[k] = within_edits(text(x[k], nx[k]), text(y[k], ny[k]), int(edits[k]))
    return near


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, number, n_chars, line hash) of each line; all short lines of a text together make one row, numbered -1."""
    for batch in small_batches(batches):
        hashed = HashedLines(batch.column(1).to_pylist())
        long, line = hashed.long_lines()
        short = np.flatnonzero((hashed.length > 0) & (hashed.length < LEAST_CHARS))
        texts, of = np.unique(hashed.text[short], return_inverse=True)
        rest = np.zeros(len(texts), dtype=np.uint64)
        np.add.at(rest, of, hashed.part(short, np.zeros(len(short), np.int64), hashed.length[short]))
        short_chars = np.bincount(of, hashed.length[short], len(texts)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(np.concatenate([hashed.text[long], texts]))),
                pa.array(np.concatenate([hashed.number[long], np.full(len(texts), -1)]).astype(np.int32)),
                pa.array(np.concatenate([hashed.length[long], short_chars])),
                pa.array(np.concatenate([line, mixed(rest).view(np.int64)])),
            ],
            names=["id", "number", "n_chars", "line"],
        )


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, shape, line hash) for every key of each line; a task gives a line's keys once, as far as it remembers."""
    seen: set[int] = set()
    for batch in small_batches(batches):
        hashed = HashedLines(batch.column(1).to_pylist())
        long, line = hashed.long_lines()
        if len(seen) > _SEEN_LINES:
            seen.clear()
        first = np.unique(line, return_index=True)[1]
        first = first[np.array([x not in seen for x in line[first].tolist()], dtype=bool)]
        seen.update(line[first].tolist())
        keys, owner = meeting_keys(hashed, long[first])
        at = first[owner]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(hashed.shapes[long[at]]), pa.array(line[at])], names=["key", "shape", "line"])


def may_be_near(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By the shapes of pairs of lines, ``b`` no shorter than ``a``: whether their lengths allow them to be near-equal, and whether all does.

    An edit adds, drops or swaps one character, so near-equal lines have nearly
    the same counts.  Differences are read digit by digit, which is right as
    long as each is small enough for its digit; longer lines go by length alone.
    """
    length = b >> 48
    edits, gap = np.maximum(EDITS, length // CHARS_PER_EDIT), length - (a >> 48)
    rest, apart, half = (b - a) & _SHAPE_MASK, np.zeros_like(a), 1 << _SHAPE_BITS - 1
    for _ in range(_SHAPE_GROUPS):
        digit = (rest + half) % (2 * half) - half
        apart += np.abs(digit)
        rest = (rest - digit) >> _SHAPE_BITS
    fits = gap <= edits
    return fits, fits & ((edits >= half) | (apart <= 2 * edits - gap))


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that tie the same of ``n`` rows together as those from ``a`` to ``b`` do."""
    least = np.arange(n)
    while True:
        low, moved = np.minimum(least[a], least[b]), least.copy()
        for side in (a, b):
            np.minimum.at(moved, least[side], low)
            np.minimum.at(moved, side, low)
        moved = moved[moved]
        if (moved == least).all():
            tied = np.flatnonzero(least != np.arange(n))
            return tied, least[tied]
        least = moved


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links lines that share a key and may be near-equal, from rows (key, shape, line) in order.

    Where more lines of fitting length share a key than the window holds, they
    are linked as they follow each other, so that no two of them get apart.
    """
    rows = np.zeros((3, 0), np.int64)
    for batch in batches:
        # The last rows come again, to meet those of the next batch.
        old = rows[:, -MEETING_WINDOW:]
        rows = np.concatenate([old, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
        rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])[: rows.shape[1]]]
        key, shape, line = rows
        at, found = np.flatnonzero(key[1:] == key[:-1]), []
        for step in range(1, MEETING_WINDOW + 1):
            at = at[at + step < len(key)]
            at = at[key[at] == key[at + step]]
            fits, near = may_be_near(shape[at], shape[at + step])
            found.append((at[near], at[near] + step))
            # Lengths rise under a key, so a line that is too long is followed by others that are.
            at = at[fits]
            if not len(at):
                break
        found += [(at, at + 1), (at, at + MEETING_WINDOW)]
        a, b = _forest(len(key), *(np.concatenate(side) for side in zip(*found, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(line[a]), pa.array(line[b])], names=["a", "b"])


def first_near_lines(bodies: list[str], blocks: list[int] | None = None) -> np.ndarray:
    """For each line, the first one near-equal to it that stays, or itself; with ``blocks``, only lines of one block are compared.

    In every round, the lines that come first under all their keys stay, and
    all others under these keys are compared with them.  A few rounds settle
    most lines.  Those left share a phrase without being near-equal, and are
    gone through one by one.
    """
    hashed = HashedLines(["\n".join(bodies)])
    key, line = meeting_keys(hashed, np.arange(len(bodies)))
    if blocks is not None:
        key = (key.view(np.uint64) + mixed(np.array(blocks, dtype=np.uint64) * np.uint64(_BASE))[line]).view(np.int64)
    # Near-equal lines lie in the same class of length or in neighbouring ones, so a common phrase brings few others together.
    length = np.maximum(hashed.length, 1)
    classes = np.where(length < 60, length / 3, 20 + 28 * np.log(length / 60)).astype(np.uint64)[line]
    key = np.concatenate([mixed(key.view(np.uint64) + classes * np.uint64(_BASE)), mixed(key.view(np.uint64) + (classes + np.uint64(1)) * np.uint64(_BASE))])
    line = np.concatenate([line, line])
    order = np.lexsort((line, key))
    key, line = key[order], line[order]
    leader = np.arange(len(bodies))
    for _ in range(_ROUNDS):
        if not len(line):
            break
        opens = np.concatenate([[True], key[1:] != key[:-1]])
        size = np.diff(np.append(np.flatnonzero(opens), len(line)))
        first = np.repeat(line[opens], size)
        leads = np.ones(len(bodies), dtype=bool)
        leads[line[first != line]] = False
        met = leads[first] & (first != line)
        pairs = np.unique(first[met] * len(bodies) + line[met])
        a, b = pairs // len(bodies), pairs % len(bodies)
        near = near_pairs(hashed, a, b)
        # Pairs come in order of the first line, so the earliest one is written last.
        leader[b[near][::-1]] = a[near][::-1]
        open_lines = ~leads & (leader == np.arange(len(bodies)))
        stay = open_lines[line] & np.repeat(size > 1, size)
        key, line = key[stay], line[stay]
    if not len(line):
        return leader
    opens = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    ends = np.repeat(np.append(opens[1:], len(key)), np.diff(np.append(opens, len(key))))
    order = np.argsort(line, kind="stable")
    own, first = np.unique(line[order], return_index=True)
    for a, rows in zip(own.tolist(), np.split(order, first[1:]), strict=True):
        if leader[a] != a:
            continue
        # Lines are in order under each key, so those after a row come later.
        met = np.zeros(len(bodies), dtype=bool)
        for row in rows.tolist():
            met[line[row + 1 : ends[row]]] = True
        met[a] = False
        b = np.flatnonzero(met)
        b = b[leader[b] == b]
        leader[b[near_pairs(hashed, np.full(len(b), a), b)]] = a
    return leader


def _near_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that go and the near-equal ones that stay, per block, from rows (block, line, body) in order."""

    def links() -> pa.RecordBatch:
        leader, at = first_near_lines(bodies, blocks), np.array(ids, dtype=np.int64)
        gone = np.flatnonzero(leader != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(at[gone]), pa.array(at[leader[gone]])], names=["line", "leader"])

    block, chars, ids, bodies, blocks = None, 0, [], [], []
    for batch in small_batches(batches):
        for own, line, body in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if own != block:
                if chars > BATCH_CHARS:
                    yield links()
                    chars, ids, bodies, blocks = 0, [], [], []
                block = own
                number = len(ids)
            ids.append(line)
            bodies.append(body)
            blocks.append(number)
            chars += len(body)
    if ids:
        yield links()


def _settled(links: DataFrame) -> DataFrame:
    """One ``leader`` that stays for every ``line`` that goes.

    A family dealt out to several blocks can lose a leader in another block.
    Its lines then look for another one, and stay if they have none.
    """
    found, open_links = None, stored(links, "links")
    while True:
        gone = open_links.select(F.col("line").alias("leader")).distinct()
        sure = open_links.join(gone, "leader", "left_anti").groupBy("line").agg(F.min("leader").alias("leader"))
        sure = stored(sure, "leaders")
        found = sure if found is None else found.unionByName(sure)
        settled = sure.select("line")
        rest = open_links.join(settled, "line", "left_anti")
        open_links = stored(rest.join(settled.withColumnRenamed("line", "leader"), "leader", "left_anti"), "links")
        if open_links.isEmpty():
            return found


def _line_texts(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of every ``line`` in ``wanted``, and perhaps of some others.

    A bit table of fixed size says which line hashes may be wanted, so the
    scan sends on those lines alone.
    """
    bit = F.pmod(F.col("line"), F.lit(64 * _FILTER_WORDS))
    words = wanted.groupBy((bit / 64).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(pmod(line, 64) AS INT))")))
    table = np.zeros(_FILTER_WORDS, dtype=np.int64)
    found = words.toPandas().to_numpy(np.int64)
    table[found[:, 0]] = found[:, 1]
    shared = source.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def run(batches):
        bits = shared.value
        for batch in small_batches(batches):
            hashed = HashedLines(batch.column(1).to_pylist())
            long, line = hashed.long_lines()
            place = np.mod(line, 64 * _FILTER_WORDS)
            hit = (bits[place // 64] >> (place % 64).astype(np.uint64)) & np.uint64(1) == 1
            once = np.flatnonzero(hit)[np.unique(line[hit], return_index=True)[1]]
            bodies = [hashed.lines[t][n] for t, n in zip(hashed.text[long[once]], hashed.number[long[once]], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(line[once]), pa.array(bodies, pa.string())], names=["line", "body"])

    return source.mapInArrow(run, "line long, body string").dropDuplicates(["line"])


def _without_copied(again: DataFrame, lines: DataFrame) -> DataFrame:
    """The repeated lines, without those that a copy of one earlier document takes from it.

    What a copy keeps is what its original keeps, so the two stay alike.
    """
    again = stored(again, "repeats")
    gone = again.groupBy("id").agg(F.sum("n_chars").alias("gone"))
    own = lines.groupBy("id").agg(F.sum("n_chars").alias("size")).join(gone, "id", "left")
    own = stored(own.select("id", (F.col("size") - F.coalesce("gone", F.lit(0))).alias("own")), "own")
    # A line with edits counts half, as they can change many of its words.
    alike = F.max(F.when(F.col("equal"), F.col("n_chars")).otherwise(F.col("n_chars") / 2))
    taken = again.where("id <> source").groupBy("id", "source", "class").agg(F.sum("n_chars").alias("taken"), alike.alias("alike"))
    taken = taken.groupBy("id", "source").agg(F.sum("taken").alias("taken"), F.sum("alike").alias("alike"))
    main = taken.groupBy("id").agg(F.max(F.struct("alike", "source", "taken")).alias("m")).select("id", "m.*")
    both = main.join(own, "id").join(own.select(F.col("id").alias("source"), F.col("own").alias("source_own")), "source")
    copies = both.where(F.col("alike") >= COPY_LIKENESS * (F.col("own") + F.col("taken") + F.col("source_own") - F.col("alike")))
    return again.join(copies.select("id", "source"), ["id", "source"], "left_anti")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", spare_copies: bool = False) -> DataFrame:
    """One row per document with lines to remove: the id, ``removed`` (their numbers from 0) and ``removed_chars``.

    Lines of at least 20 characters count as equal within two edits, or within
    one edit in every 30 characters of the longer line.  The first of them, by
    document id and line, stays.  With ``spare_copies``, a document that as a whole copies one earlier
    document keeps the lines it has from there, so that document dedup can
    still tell that it is a copy.  Null and empty texts have no lines.  Rows
    without an id are never changed, and rows that repeat an id share one result.
    """
    source = docs.select(F.col(quoted(doc_id)).cast("long").alias("id"), F.col(quoted(text)).cast("string").alias("body"))
    source = source.where("id is not null")
    lines = stored(source.mapInArrow(_line_rows, "id long, number int, n_chars long, line long"), "lines")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = source.mapInArrow(_line_keys, "key long, shape long, line long").repartition("key").sortWithinPartitions("key", "shape", "line")
    families = stored(connected_components(keyed.mapInArrow(_meetings, "a long, b long")), "families")
    firsts = lines.groupBy("line").agg(F.min(F.struct("id", "number")).alias("first"), F.count("*").alias("copies"))
    firsts = stored(firsts, "firsts")

    bodies = _line_texts(source, families.select(F.col("node").alias("line")))
    members = families.withColumnRenamed("node", "line").join(bodies, "line").join(firsts, "line")
    members = stored(members.select(F.col("line").alias("id"), "component", "body", "first", F.char_length("body").alias("size")), "bodies")
    dealt = deal_families(members.select("id", "component", "size"), BLOCK_CHARS).join(members.select("id", "body", "first"), "id")
    # Comparing costs more than its bytes tell, so the blocks go to a fixed number of tasks.
    dealt = dealt.repartition(tasks, "block").sortWithinPartitions("block", "first").select("block", "id", "body")
    leaders = _settled(dealt.mapInArrow(_near_lines, "line long, leader long"))

    # Where each line that occurs again, exactly or nearly, is kept.
    kept = leaders.join(firsts.select(F.col("line").alias("leader"), "first"), "leader")
    exact = firsts.where("copies > 1").join(leaders, "line", "left_anti").select("line", F.col("line").alias("leader"), "first", "copies")
    again = stored(kept.join(firsts.select("line", "copies"), "line").select(exact.columns).unionByName(exact), "again")
    total = firsts.agg(F.sum("copies")).first()[0] or 0
    # No more than a thousand lines can make up a thousandth of all lines each; their copies don't move.
    common = F.col("copies") * 1000 > total
    rare = lines.join(F.broadcast(again.where(common).select("line")), "line", "left_anti")
    rare = rare.join(again.where(~common), "line")
    again = lines.join(F.broadcast(again.where(common)), "line").unionByName(rare)
    again = again.withColumn("class", F.col("leader")).where("id <> first.id or number <> first.number")
    if spare_copies:
        again = again.select("id", "number", "n_chars", "class", F.col("first.id").alias("source"), F.expr("line = leader").alias("equal"))
        again = _without_copied(again, lines)
    again = again.where("number >= 0").groupBy(F.col("id").alias(doc_id))
    return again.agg(F.array_sort(F.collect_set("number")).alias("removed"), F.sum("n_chars").alias("removed_chars"))


def deduplicate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", spare_copies: bool = False) -> DataFrame:
    """The documents without the lines that ``repeated_lines`` names; all columns and rows stay."""
    found = repeated_lines(docs, doc_id, text, spare_copies)
    found = found.select(F.col(quoted(doc_id)).cast("long").alias("__id"), F.col("removed").alias("__removed"))
    joined = docs.join(found, F.col(quoted(doc_id)).cast("long") == F.col("__id"), "left")
    places = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__removed")
    left = let(F.split(F.col(quoted(text)), "\n"), lambda lines: F.array_join(F.transform(places(lines), lambda k: F.get(lines, k)), "\n"))
    short = F.when(F.col("__removed").isNull(), F.col(quoted(text))).otherwise(left)
    return joined.withColumn(text, short).select(*map(quoted, docs.columns))
