"""Finds stretches of a text that repeat themselves, and leaves one copy of each.

A run is a stretch of words with a period: the words that far apart are equal.
A run holds a repeated short sequence of words throughout, so only stretches
covered by such sequences are searched.  There, suffix trees of the words and
of their reversal, built by Ukkonen's algorithm, tell how far two places agree
in both directions.  Every run has a Lyndon root, which ends where the next
smaller suffix starts under one of the two orders of the words.  All those
candidates are extended to both sides at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrail.llm.arrow import quoted, small_batches
from cabtrail.llm.words import mixed

# A run has at least this many words and two whole periods.
LEAST_WORDS = 12
# Any run is covered by sequences of this many words that occur again in it.
_GRAM = LEAST_WORDS // 2


class SuffixTree:
    """A suffix tree with constant-time longest common extensions.

    ``codes`` are numbers from 1 on; the tree adds an end mark below them all.
    The Euler tour is kept as the order of the leaves and, between neighbours,
    the depth of the highest node passed; the least of these depths between two
    leaves belongs to their lowest common ancestor.
    """

    def __init__(self, codes: list[int]):
        self.size = len(codes) + 1
        leaves, level = self._tour(*self._grow([*codes, 0], max(codes, default=0) + 1))
        self.rank = np.empty(self.size, dtype=np.int64)
        self.rank[leaves] = np.arange(self.size)
        self._least = [level]
        step = 1
        while 2 * step <= self.size:
            level = np.minimum(level[:-step], level[step:])
            self._least.append(level)
            step *= 2

    @staticmethod
    def _grow(text: list[int], letters: int) -> tuple[dict[int, int], list[int], int]:
        """Ukkonen's construction: the edges by node and first letter, and each node's depth, -1 for a leaf."""
        end = len(text)
        start, stop, link, depths = [0], [0], [0], [0]
        edges: dict[int, int] = {}
        node = ahead = at = pending = 0
        for i, letter in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not ahead:
                    at = i
                key = node * letters + text[at]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    start.append(i)
                    stop.append(end)
                    link.append(0)
                    depths.append(-1)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    first = start[child]
                    span = stop[child] - first
                    if ahead >= span:
                        node = child
                        at += span
                        ahead -= span
                        continue
                    if text[first + ahead] == letter:
                        ahead += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    inner = len(start)
                    edges[key] = inner
                    start += (first, i)
                    stop += (first + ahead, end)
                    link += (0, 0)
                    depths += (depths[node] + ahead, -1)
                    start[child] = first + ahead
                    edges[inner * letters + text[first + ahead]] = child
                    edges[inner * letters + letter] = inner + 1
                    if unlinked:
                        link[unlinked] = inner
                    unlinked = inner
                pending -= 1
                if node:
                    node = link[node]
                elif ahead:
                    ahead -= 1
                    at = i - pending + 1
        return edges, depths, letters

    @staticmethod
    def _tour(edges: dict[int, int], depths: list[int], letters: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and the depth at which each leaves the path of the one before."""
        keys = np.fromiter(edges.keys(), dtype=np.int64, count=len(edges))
        order = np.argsort(keys)[::-1]
        # Children of a node lie side by side, the greatest letter first, ready to be stacked.
        parent, child = keys[order] // letters, np.fromiter(edges.values(), dtype=np.int64, count=len(edges))[order]
        depth = np.array(depths)
        last = np.append(parent[1:] != parent[:-1], True)
        branch = np.full(len(depth), -1)
        branch[child[~last]] = depth[parent[~last]]
        children: list = [()] * len(depth)
        children_in_order, bounds = child.tolist(), [0, *(np.flatnonzero(last) + 1).tolist()]
        for node, a, b in zip(parent[last].tolist(), bounds, bounds[1:], strict=False):
            children[node] = children_in_order[a:b]
        tour, stack = [], [0]
        while stack:
            node = stack.pop()
            tour.append(node)
            stack += children[node]
        tour = np.array(tour)
        # Every leaf but the first lies below one node that the tour branched off to.
        leaf = depth[tour] < 0
        turns = np.maximum.accumulate(np.where(branch[tour] >= 0, np.arange(len(tour)), 0))
        # Leaves arise in the order of their suffixes.
        suffix = np.cumsum(depth < 0) - 1
        return suffix[tour[leaf]], np.maximum(branch[tour[turns[leaf]]], 0).astype(np.int32)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal letters from positions ``a`` and ``b`` on; the two differ in every pair."""
        x, y = self.rank[a], self.rank[b]
        left, right = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((right - left).astype(float))[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            least = self._least[k]
            out[at] = np.minimum(least[left[at]], least[right[at] - (1 << k)])
        return out


def _next_less(rank: list[int]) -> list[int]:
    """For each place, the next one with a smaller value, or the length of the list."""
    after, waiting = [len(rank)] * len(rank), []
    for i, value in enumerate(rank):
        while waiting and rank[waiting[-1]] > value:
            after[waiting.pop()] = i
        waiting.append(i)
    return after


def maximal_runs(words: list, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs with at least ``least`` words, by start, then period."""
    n = len(words)
    known: dict = {}
    letters = [known.setdefault(word, len(known) + 1) for word in words]
    tree = SuffixTree(letters)
    starts, ends = [], []
    for rank in (tree.rank, -tree.rank):
        after = np.array(_next_less(rank.tolist()))[:n]
        # Two periods must fit into the text.
        at = np.flatnonzero((after < n) & (after - np.arange(n) <= n // 2))
        starts.append(at)
        ends.append(after[at])
    i, j = np.concatenate(starts), np.concatenate(ends)
    ahead = tree.common(i, j)
    del tree
    behind = np.zeros(len(i), dtype=np.int64)
    inner = np.flatnonzero(i > 0)
    behind[inner] = SuffixTree(letters[::-1]).common(n - i[inner], n - j[inner])
    period = j - i
    start, length = i - behind, period + behind + ahead
    good = (length >= 2 * period) & (length >= least)
    return np.unique(np.stack([start, length, period], axis=1)[good][:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def repetitive_stretches(codes: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Stretches, as places in ``codes``, outside which no text has a run.

    Each word of a stretch lies in a sequence of words that occurs again in the
    same stretch.  Cutting a stretch can take a sequence's partner away, so the
    search repeats until nothing changes.
    """
    grams = codes[: max(0, len(codes) - _GRAM + 1)].astype(np.uint64)
    for k in range(1, _GRAM):
        grams = mixed(grams * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(grams)].astype(np.uint64))
    group, size = text, len(codes) + 1
    at = np.arange(len(grams))
    while True:
        at = at[group[at] == group[at + _GRAM - 1]]
        at = at[_repeated(grams[at] ^ mixed(group[at].astype(np.uint64) + np.uint64(1)))]
        edge = np.zeros(len(codes) + 1, dtype=np.int64)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + _GRAM, -1)
        covered = np.cumsum(edge[:-1]) > 0
        opens = covered & np.concatenate([[True], ~covered[:-1] | (group[1:] != group[:-1])])
        if covered.sum() == size:
            first = np.flatnonzero(opens)
            last = np.flatnonzero(covered & np.concatenate([opens[1:] | ~covered[1:], [True]])) + 1
            return list(zip(first.tolist(), last.tolist(), strict=True))
        size = covered.sum()
        # Words outside get groups of their own, which no sequence fits into.
        group = np.where(covered, np.cumsum(opens), -np.arange(1, len(codes) + 1))


def text_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words; see ``maximal_runs``."""
    sizes = [len(words) for words in texts]
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    found: list[list[np.ndarray]] = [[] for _ in texts]
    if bounds[-1]:
        codes = np.fromiter(map(hash, chain.from_iterable(texts)), dtype=np.int64, count=int(bounds[-1]))
        for first, last in repetitive_stretches(codes, np.repeat(np.arange(len(texts)), sizes)):
            text = int(np.searchsorted(bounds, first, side="right")) - 1
            first, last = first - int(bounds[text]), last - int(bounds[text])
            runs = maximal_runs(texts[text][first:last])
            runs[:, 0] += first
            found[text].append(runs)
    return [np.concatenate(runs) if runs else np.zeros((0, 3), dtype=np.int64) for runs in found]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those after the first period of a run."""
    if len(runs):
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
    return b" ".join(words)


RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def find_periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``runs`` and ``collapsed``.

    Words are separated by ASCII white space and numbered from 0.  ``runs``
    lists every run of at least twelve words by start, then period; no word
    next to a run continues it.  ``collapsed`` is the text without the repeats,
    its words joined by single spaces.  Null, empty and blank texts have no
    words, no runs and an empty ``collapsed``.
    """
    source = docs.select(F.col(quoted(doc_id)), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [body.split() for body in batch.column(1).cast(pa.binary()).to_pylist()]
            found = text_runs(texts)
            rows = np.concatenate(found)
            runs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], names=["start", "length", "period"])
            bounds = np.concatenate([[0], np.cumsum([len(runs) for runs in found])]).astype(np.int32)
            short = pa.array([collapsed(words, own) for words, own in zip(texts, found, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(words) for words in texts], pa.int64()), pa.ListArray.from_arrays(bounds, runs), short.cast(pa.string())],
                names=[doc_id, "n_words", "runs", "collapsed"],
            )

    schema = T.StructType([source.schema[0], T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    return source.mapInArrow(run, schema)
