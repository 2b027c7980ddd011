"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

Documents with equal shingle sets form a class, and its least id stands for it.
Classes that share a MinHash band form families.  Inside a family, a search
over the full shingle sets finds every link, without ever listing all pairs:
it walks from document to document and compares each only with those not yet
reached.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.arrow import quoted, small_batches
from cabtrail.llm.components import connected_components, deal_families, stored
from cabtrail.llm.shingles import circulant_minhash, shingle_sets
from cabtrail.llm.words import mixed

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# A pair at 75 % similarity shares no band once in 17,000 times.
BANDS = 36
BAND_WIDTH = 5
# Shingles that one task compares at once; a larger family is dealt out by pairs of blocks.
BLOCK_SHINGLES = 4_000_000


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salts = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in small_batches(batches):
        sets = shingle_sets(batch.column(1).to_pylist(), SHINGLE_WORDS)
        full = [i for i, s in enumerate(sets) if len(s)]
        bands: list[np.ndarray | None] = [None] * len(sets)
        content: list[bytes | None] = [None] * len(sets)
        if full:
            values = circulant_minhash([sets[i] for i in full], BANDS * BAND_WIDTH).astype(np.uint64)
            keys = np.broadcast_to(salts, (len(full), BANDS))
            for k in range(BAND_WIDTH):
                keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k::BAND_WIDTH])
            for i, key in zip(full, keys.astype(np.int64), strict=True):
                bands[i] = key
                content[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(content, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            names=["id", "n_shingles", "content", "bands"],
        )


def linked_groups(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """For each set, the index of the first set that it reaches over links of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    seen = np.zeros(int(codes.max()) + 1, dtype=bool)
    group = np.full(len(sets), -1)
    open_codes, open_owner = codes, owner
    for root in range(len(sets)):
        if group[root] >= 0:
            continue
        group[root] = root
        waiting = [root]
        while waiting:
            at = waiting.pop()
            own = codes[bounds[at] : bounds[at + 1]]
            seen[own] = True
            shared = np.bincount(open_owner[seen[open_codes]], minlength=len(sets))
            seen[own] = False
            near = (100 * shared >= percent * (sizes + sizes[at] - shared)) & (group < 0)
            if near.any():
                group[near] = root
                waiting += np.flatnonzero(near).tolist()
                still = group[open_owner] < 0
                open_codes, open_owner = open_codes[still], open_owner[still]
    return group


def _verified_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each block, from rows (block, id, text) sorted by block."""

    def edges(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        group = linked_groups(sets)
        linked = np.flatnonzero(group != np.arange(len(group)))
        at = np.array(ids, dtype=np.int64)
        return pa.RecordBatch.from_arrays([pa.array(at[linked]), pa.array(at[group[linked]])], names=["a", "b"])

    block, ids, sets = None, [], []
    for batch in small_batches(batches):
        keys = batch.column(0).to_pylist()
        for key, doc, own in zip(keys, batch.column(1).to_pylist(), shingle_sets(batch.column(2).to_pylist()), strict=True):
            if key != block:
                if len(ids) > 1:
                    yield edges(ids, sets)
                block, ids, sets = key, [], []
            ids.append(doc)
            sets.append(own)
    if len(ids) > 1:
        yield edges(ids, sets)


def near_duplicate_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of five-word shingles are at least
    75 % alike.  ``component_id`` is the least id that a document reaches over
    links, and the document with that id is ``kept``.  Null and blank texts
    have no shingles and link with nothing.  Rows that repeat an id share one
    result; rows without an id keep a null component and stay.
    """
    source = docs.select(F.col(quoted(doc_id)).cast("long").alias("id"), F.col(quoted(text)).cast("string").alias("body"))
    signed = stored(
        source.mapInArrow(_signatures, "id long, n_shingles long, content binary, bands array<long>"), "signatures"
    )
    classes = signed.where("content is not null and id is not null").groupBy("content").agg(F.min("id").alias("first_id"))
    classes = stored(classes, "classes")
    first = signed.join(classes.select(F.col("first_id").alias("id"), "content"), ["id", "content"])
    banded = first.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    candidates = banded.join(shared.select("band", "a"), "band").select("a", F.col("id").alias("b"))
    families = connected_components(candidates)

    members = first.select("id", F.col("n_shingles").alias("size")).join(families.withColumnRenamed("node", "id"), "id")
    dealt = deal_families(members, BLOCK_SHINGLES)
    compared = dealt.join(source, "id").select("block", "id", "body").repartition("block").sortWithinPartitions("block", "id")
    links = compared.mapInArrow(_verified_links, "a long, b long")
    components = connected_components(links).withColumnRenamed("node", "first_id")

    found = classes.join(components, "first_id", "left").select("content", F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "id")
    return signed.join(found, "content", "left").select(
        F.col("id").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        (F.col("id").isNull() | (component == F.col("id"))).alias("kept"),
    )
