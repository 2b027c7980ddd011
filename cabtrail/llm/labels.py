"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.components import stored


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, doc_id: str, text: str) -> DataFrame:
    """Up to ``per_class`` documents of each label, as columns ``id``, ``body`` and ``label``.

    The choice depends only on the ids.  The sample's ids are bounded, so they
    are broadcast, and no text moves but the sample's own.  Null labels and
    null ids are left out.
    """
    chosen = None
    known = labels.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("body"))
    return stored(texts.join(F.broadcast(chosen), "id"), "sample")
