"""Splits many texts into words and hashes them with NumPy, a buffer at a time."""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np

# The six ASCII white-space characters.
BLANKS = b" \t\n\v\f\r"
# Everything but ASCII letters; bytes of other scripts count as letters.
NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_SLICE = 1 << 19
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """The words of a list of texts, in order."""

    hashes: np.ndarray  # 64-bit hash of each lower-cased word, the same on every machine
    text: np.ndarray  # index of the text that holds the word
    start: np.ndarray  # first byte of the word in ``buffer``
    length: np.ndarray  # bytes in the word
    buffer: np.ndarray  # the lower-cased texts as UTF-8, each followed by a newline
    bounds: np.ndarray  # where each text starts in ``buffer``, and the buffer's end


@functools.cache
def _byte_values() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@functools.cache
def _breaks(separators: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def split_words(texts: list[str | None], separators: bytes = BLANKS) -> Words:
    """Words of each text: runs of bytes outside ``separators``, with ``A``–``Z`` lower-cased.

    Null texts have no words.  A word's hash sums its bytes' random values,
    each times a power of an odd number for its place in the word.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    buffer = np.frombuffer(b"\n".join([*raw, b""]).lower(), dtype=np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])]).astype(np.int64)
    breaks = _breaks(separators)
    inside = ~breaks[buffer]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    start, end = edges[::2], edges[1::2]
    hashes = np.empty(len(start), dtype=np.uint64)
    values, first = _byte_values(), 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + _SLICE)))
        lengths = end[first:last] - start[first:last]
        powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, dtype=np.uint64))
        own = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        place = np.arange(int(lengths.sum())) - np.repeat(own, lengths)
        at = place + np.repeat(start[first:last], lengths)
        hashes[first:last] = np.add.reduceat(values[buffer[at]] * powers[place], own)
        first = last
    return Words(mixed(hashes), np.searchsorted(bounds, start, side="right") - 1, start, end - start, buffer, bounds)


def prefix_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of each word's first ``size`` bytes; a shorter word counts as a whole."""
    values, total = _byte_values(), np.zeros(len(words.start), dtype=np.uint64)
    for k in range(size):
        at = np.minimum(words.start + k, len(words.buffer) - 1)
        total = mixed(total + values[words.buffer[at]] * (words.length > k))
    return total
