"""Byte-pair encoding as a finite automaton over tokens.

A byte-level BPE vocabulary and its ranked merges are compiled into a
deterministic automaton: a state is the token just emitted, an arc is the token
that may follow, and its label is that token's bytes.  Each merge in turn adds
one gadget.  The gadget of ``(u, v)`` leads the joint token ``uv`` along every
path that spelled ``u`` then ``v``, and cuts the arc from ``u`` to ``v``.  After
the last merge, a word spells exactly one path, its BPE encoding.

The cut arcs of 50,000 merges would fill a table of billions of cells, so each
gadget is stored as the span of merge ranks over which a piece stays open at a
token's edge.  A cell of the arc table is worked out from these spans when a
word first needs it, then looked up.
"""

from __future__ import annotations

import collections
import functools
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cabtrail.llm.arrow import add_column

# Pieces that byte-level BPE never merges across: English contractions, then
# letters, digits or other marks with one leading space, then white space.
PIECES = r"'(?:[stmd]|re|ve|ll)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+"
# Two or more Unicode white-space characters.
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")
_OPEN = 1 << 60
_KEPT_WORDS = 600_000
_KEPT_ARCS = 1_000_000


def blank_safe_spans(text: str) -> Iterator[str]:
    """Cuts a text so that ``PIECES`` splits each span as BPE pre-splitting splits the whole.

    The last blank of a run belongs to the word after it, the rest forms a
    piece of its own, and a run that ends the text stays in one piece.
    """
    at = 0
    for run in _BLANKS.finditer(text):
        start, end = run.span()
        cut = end if end == len(text) else end - 1
        yield text[at:start]
        yield text[start:cut]
        at = cut
    yield text[at:]


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-ins of byte-level vocabularies: visible Latin-1 bytes stand for themselves, the rest follow from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def byte_labels(spec: dict) -> dict[int, bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    alphabet = _byte_alphabet()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = {i: bytes(alphabet[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}
    return plain | {i: t.encode() for t, i in special.items()}


class _WordTable(dict):
    """Encoded words, filled in as texts need them; it starts afresh when full, so its memory is bounded."""

    def __init__(self, encode_word):
        self._encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        ids = np.array(self._encode_word(word.encode()), dtype="<u4").tobytes()
        if len(word) < 100:
            self[word] = ids
        return ids


class MergeAutomaton:
    """Encodes words by table-driven transitions and decodes by emitting arc labels."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.labels = byte_labels(spec)
        self._joint: dict[tuple[int, int], int] = {}
        # For each token, the pieces at its left and its right edge, each with the merge rank that closes it.
        self._left = {i: [(i, _OPEN)] for i in ids.values()}
        self._right = {i: [(i, _OPEN)] for i in ids.values()}
        self._arcs: dict[tuple[int, int], bool] = {}
        self._tokens = {label: i for i, label in self.labels.items() if len(label) == 1}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._add_gadget(rank, ids[left], ids[right], ids[left + right])
        starts: dict[bytes, set[int]] = collections.defaultdict(lambda: {1})
        for token in self._tokens:
            starts[token[:2]].add(len(token))
        # Label lengths by the first two bytes, longest first.
        self._lengths = collections.defaultdict(lambda: [1], {k: sorted(n, reverse=True) for k, n in starts.items()})
        self._words = _WordTable(self.encode_word)
        self._split = regex.compile(PIECES).findall
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _add_gadget(self, rank: int, u: int, v: int, uv: int) -> None:
        """Leads ``uv`` along the path ``u``, ``v`` if earlier merges left one, then cuts that path."""
        label = self.labels[u] + self.labels[v]
        reached = all(self._tokens.get(self.labels[t]) == t for t in (u, v)) and self._follows(u, v)
        self._joint[u, v] = rank
        if reached and label not in self._tokens:
            self._tokens[label] = uv
            self._left[uv] = [(p, min(end, rank)) for p, end in self._left[u]] + [(uv, _OPEN)]
            self._right[uv] = [(p, min(end, rank)) for p, end in self._right[v]] + [(uv, _OPEN)]

    def _follows(self, u: int, v: int) -> bool:
        """Whether no merge so far joins a piece at the right edge of ``u`` to one at the left edge of ``v``.

        Merges run from left to right: at the rank that closes a left-edge
        piece, its left neighbour is served first.
        """
        for p, p_end in self._right[u]:
            for q, q_end in self._left[v]:
                rank = self._joint.get((p, q))
                if rank is not None and rank < p_end and rank <= q_end:
                    return False
        return True

    def _arc(self, u: int, v: int) -> bool:
        known = self._arcs.get((u, v))
        if known is None:
            if len(self._arcs) >= _KEPT_ARCS:
                self._arcs.clear()
            known = self._arcs[u, v] = self._follows(u, v)
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one pre-split word: the only path of arcs whose labels spell it.

        The walk takes the longest label first and steps back from a state
        without a fitting arc.  Two paths never meet at one position, so a
        position left once is closed for good and the work stays linear.
        """
        tokens, lengths, labels, arc = self._tokens, self._lengths, self.labels, self._arc
        if word in tokens:
            return [tokens[word]]
        path: list[int] = []
        closed: set[int] = set()
        at, shorter_than, end = 0, len(word) + 1, len(word)
        while at < end:
            for n in lengths[word[at : at + 2]]:
                if n < shorter_than and at + n <= end and at + n not in closed:
                    token = tokens.get(word[at : at + n])
                    if token is not None and (not path or arc(path[-1], token)):
                        path.append(token)
                        at, shorter_than = at + n, end + 1
                        break
            else:
                closed.add(at)
                shorter_than = len(labels[path.pop()])
                at -= shorter_than
        return path

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        word_ids, out = self._words.__getitem__, []
        for k, part in enumerate(self._specials.split(text) if self._specials else [text]):
            if k % 2:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                for span in blank_safe_spans(part):
                    out += map(word_ids, self._split(span))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text that the arcs' labels spell; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _automaton(tokenizer_json: str) -> MergeAutomaton:
    return MergeAutomaton(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text; a vocabulary is a few MB at most, so it travels to the tasks by broadcast."""
    return Path(path).read_text(encoding="utf-8")


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Adds the ids of each whole text as binary: little-endian unsigned 32-bit integers.

    Special tokens that occur in a text get their own ids.  A null or empty
    text gives no ids.  All other columns stay; one already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    return add_column(docs, text, into, T.BinaryType(), lambda: _automaton(shared.value).encode, "")


def decode_ids(docs: DataFrame, tokenizer_json: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Adds the text that each row's ids spell; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    return add_column(docs, ids, into, T.StringType(), lambda: _automaton(shared.value).decode, b"")
