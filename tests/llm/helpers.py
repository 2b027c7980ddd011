"""Small document tables for the corpus tests.  All texts are made up."""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ren su to vel da pin or est un gra fe".split()


def prose(seed: int, words: int = 60) -> str:
    """Reproducible nonsense prose."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


ODD_TEXTS = [None, "", "   ", "\n\n", "one", "A b\tC  d\n", "é" * 300, "x" * 20_000, "same words " * 40, "😀 日本語 \x85 text"]


def documents(spark, texts, **extra):
    """A table (doc_id, text) with one column more for each keyword."""
    rows = [(i, t, *extra.values()) for i, t in enumerate(texts)]
    names = "".join(f", {name} string" for name in extra)
    return spark.createDataFrame(rows, f"doc_id long, text string{names}")
