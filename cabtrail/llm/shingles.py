"""Word shingles and circulant MinHash signatures, computed with NumPy for many texts at once.

A text's shingle set holds every distinct run of ``width`` consecutive words.
A text with fewer words has its whole sequence as the one shingle, and a text
without words has an empty set.
"""

from __future__ import annotations

import functools

import numpy as np

from cabtrail.llm.words import mixed, split_words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    count = max(0, len(words) - width + 1)
    out = words[:count].copy()
    for k in range(1, width):
        out = out * _MULTIPLIER + words[k : count + k]
    return mixed(out)


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text; equal word runs hash alike on every machine."""
    words = split_words(texts)
    runs = _runs(words.hashes, width)
    bounds = np.searchsorted(words.text, np.arange(len(texts) + 1)).tolist()
    sets = []
    for start, end in zip(bounds, bounds[1:], strict=False):
        if end - start >= width:
            sets.append(np.unique(runs[start : end - width + 1]))
        else:
            sets.append(_runs(words.hashes[start:end], end - start) if end > start else runs[:0])
    return sets


@functools.lru_cache(maxsize=2)
def _permutation(bits: int) -> np.ndarray:
    """A fixed permutation of 0 .. 2**bits - 1, written twice in a row so that a shifted read never wraps."""
    order = np.random.Generator(np.random.PCG64(20240229)).permutation(1 << bits).astype(np.int32)
    return np.concatenate([order, order])


def circulant_minhash(sets: list[np.ndarray], coordinates: int, bits: int = 20) -> np.ndarray:
    """Signatures of non-empty shingle sets, one row each, from only two permutations.

    The hash bits scatter the shingles over ``2**bits`` places (the first
    permutation).  Coordinate ``k`` is the least value that the second
    permutation, shifted by ``k`` places, gives to any of them.
    """
    order = _permutation(bits)
    signatures = np.empty((len(sets), coordinates), dtype=np.int32)
    first = 0
    while first < len(sets):
        last, total = first, 0
        while last < len(sets) and (last == first or total + len(sets[last]) <= 1 << 16):
            total += len(sets[last])
            last += 1
        places = (np.concatenate(sets[first:last]) >> np.uint64(64 - bits)).astype(np.intp)
        starts = np.cumsum([0, *map(len, sets[first : last - 1])])
        for k in range(coordinates):
            signatures[first:last, k] = np.minimum.reduceat(order[k:].take(places), starts)
        first = last
    return signatures
