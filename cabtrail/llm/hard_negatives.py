"""Mines hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Anchors are clustered by direction.  For each cluster, the angle to its centre
bounds the score that a candidate can reach with any member.  The candidates
are sorted by that bound once, and every member walks down the shared list
until nothing further on can change its result.

The candidates are dealt out in parts of bounded size.  Every part meets all
anchors, a bounded block of one cluster at a time, and gives its best few rows
for each of them; the best few of all parts follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.llm.arrow import quoted
from cabtrail.llm.components import stored

# Numbers in the vectors that one task holds, and anchors that walk their list together.
PART_VALUES = 8_000_000
BLOCK_ANCHORS = 256
# Centres are fitted on this many anchors at most.
CENTRE_SAMPLE = 20_000
_CENTRES = 64


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    sizes = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.sqrt((rows**2).sum(axis=1))
    return rows / np.maximum(length, 1e-300)[:, None], length


def cluster_centres(rows: np.ndarray, centres: int = _CENTRES, rounds: int = 8) -> np.ndarray:
    """Unit vectors in the middle of groups of similar directions, by spherical k-means from spread-out rows."""
    unit, _ = _directions(rows)
    found = unit[np.linspace(0, len(unit) - 1, min(centres, len(unit)), dtype=int)] if len(unit) else unit
    for _ in range(rounds if len(found) else 0):
        nearest = (unit @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, unit)
        moved, length = _directions(sums)
        found = np.where(length[:, None] > 0, moved, found)
    return found


def best_rows(owner: np.ndarray, score: np.ndarray, ident: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` best rows of each owner: higher scores first, then smaller ids."""
    order = np.lexsort((ident, -score, owner))
    first = np.flatnonzero(np.concatenate([[True], owner[order][1:] != owner[order][:-1]])) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < most]


class Wants(NamedTuple):
    """What the anchors of one block look for; an anchor can want several things."""

    anchor: np.ndarray  # row of the anchor in its block
    ident: np.ndarray  # its id
    label: np.ndarray
    ceiling: np.ndarray  # greatest score that counts


class SharedList:
    """The candidates of one part, and the walk of anchors down their list."""

    def __init__(self, ident: np.ndarray, label: np.ndarray, rows: np.ndarray):
        self.ident, self.label, self.rows = ident, label, rows
        self.unit, self.length = _directions(rows)

    def walk(self, anchors: np.ndarray, wants: Wants, most: int, least_percent: int | None) -> tuple[np.ndarray, ...]:
        """The best ``most`` candidates of each want: places in ``wants``, places in the list, and scores.

        ``anchors`` are the vectors of one cluster.  Without ``least_percent``
        the candidates have the anchor's label; with it they have another one,
        and their score is at least that share of the ceiling.
        """
        unit, length = _directions(anchors)
        centre = _directions(unit.sum(axis=0, keepdims=True))[0][0]
        spread = np.arccos(np.clip(unit @ centre, -1, 1)).max()
        away = np.arccos(np.clip(self.unit @ centre, -1, 1))
        bound = self.length * np.cos(np.maximum(away - spread, 0))
        order = np.argsort(-bound, kind="stable")
        # Rounding must not end a walk early.
        bound = bound[order] + 1e-6 * self.length.max(initial=0)
        n = len(wants.ident)
        found = tuple(np.zeros(0, dtype=kind) for kind in (np.int64, np.int64, np.float64))
        least = np.full(n, -np.inf) if least_percent is None else least_percent * wants.ceiling / 100 - 1e-6
        active, start, stride = np.arange(n), 0, 64
        while start < len(order):
            active = active[bound[start] * length[wants.anchor[active]] >= least[active]]
            if not len(active):
                break
            at = order[start : start + stride]
            members, place = np.unique(wants.anchor[active], return_inverse=True)
            score = (anchors[members] @ self.rows[at].T)[place]
            ceiling = wants.ceiling[active, None]
            fits = (score >= least[active, None]) & (score <= ceiling) & (self.ident[at] != wants.ident[active, None])
            same = self.label[at] == wants.label[active, None]
            fits &= same if least_percent is None else ~same & (100 * score >= least_percent * ceiling)
            want, hit = np.nonzero(fits)
            if len(want):
                new = active[want], at[hit], score[want, hit]
                found = tuple(np.concatenate(pair) for pair in zip(found, new, strict=True))
                best = best_rows(found[0], found[2], self.ident[found[1]], most)
                found = tuple(column[best] for column in found)
                full = np.flatnonzero(np.bincount(found[0], minlength=n) == most)
                least[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
            start, stride = start + stride, min(2 * stride, 4096)
        return found


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Rows of one part and cluster at a time, ``BLOCK_ANCHORS`` at most, from rows sorted by both."""
    for batch in batches:
        part, cluster = (batch.column(k).to_numpy() for k in (0, 1))
        turns = np.flatnonzero((part[1:] != part[:-1]) | (cluster[1:] != cluster[:-1])) + 1
        cuts = np.union1d(turns, np.arange(0, batch.num_rows, BLOCK_ANCHORS)).tolist()
        for first, last in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
            yield int(part[first]), int(cluster[first]), batch.slice(first, last - first)


def _best_of_parts(rows: DataFrame, parts: int, width: int, anchors: DataFrame, most: int, least_percent: int | None) -> DataFrame:
    """The best candidates (``anchor``, ``ceiling``, ``id``, ``score``, ``rank``) for each anchor and each of its ceilings."""
    columns = ["part", "cluster", "id", "label", "vector", "ceilings"]
    held = rows.withColumns(
        {"part": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), "cluster": F.lit(-1), "ceilings": F.array().cast("array<double>")}
    )
    asked = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    met = held.select(columns).unionByName(asked.select(columns)).repartition(parts, "part").sortWithinPartitions("part", "cluster")

    def gathered(pieces: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
        table = pa.Table.from_batches(pieces).combine_chunks()
        vectors, ceilings = (table.column(name).chunk(0) for name in ("vector", "ceilings"))
        return table.column("id").to_numpy(), table.column("label").to_numpy(), _matrix(vectors, width), ceilings

    def answers(candidates: SharedList, pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
        ident, label, vectors, ceilings = gathered(pieces)
        owner = np.repeat(np.arange(len(ident)), np.diff(np.asarray(ceilings.offsets)))
        wants = Wants(owner, ident[owner], label[owner], ceilings.flatten().to_numpy())
        want, place, score = candidates.walk(vectors, wants, most, least_percent)
        found = wants.ident[want], wants.ceiling[want], candidates.ident[place], score
        return pa.RecordBatch.from_arrays([pa.array(column) for column in found], names=["anchor", "ceiling", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, candidates, held, waiting = None, None, [], []
        for part, cluster, piece in _pieces(batches):
            if waiting and ((part, cluster) != now or sum(p.num_rows for p in waiting) >= BLOCK_ANCHORS):
                yield answers(candidates, waiting)
                waiting = []
            if now is None or part != now[0]:
                candidates, held = None, []
            now = part, cluster
            if cluster < 0:
                held.append(piece)
            elif held:
                candidates, held = SharedList(*gathered(held)[:3]), []
            # A part without candidates has nothing to offer.
            if cluster >= 0 and candidates:
                waiting.append(piece)
        if waiting:
            yield answers(candidates, waiting)

    found = met.mapInArrow(run, "anchor long, ceiling double, id long, score double")
    place = F.row_number().over(Window.partitionBy("anchor", "ceiling").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def _clustered(anchors: DataFrame, width: int) -> DataFrame:
    """The anchors with the ``cluster`` of the nearest centre, fitted on a bounded sample of them."""
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(CENTRE_SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    centres = cluster_centres(_matrix(sample, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = (_matrix(batch.column("vector"), width) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32))], names=[*batch.schema.names, "cluster"])

    return anchors.mapInArrow(run, "id long, label long, vector array<double>, cluster int")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Components are scaled by ``scale`` and rounded down, so that scores, which
    are inner products, are whole numbers.  An anchor's positives are the
    ``positives`` best other rows of its label.  A positive's negatives are the
    ``negatives`` best rows of other labels that score from ``least_percent``
    percent of its score up to all of it.  Ties go to the smaller id.  Rows
    without an id, a label or a vector, and those with a null or non-finite
    component, take no part.  A shorter vector counts as filled up with zeros.
    A positive that no row comes near to has no result, nor has an empty table.
    """
    finite = F.forall(quoted(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    known = vectors.where(finite & F.col(quoted(vec_id)).isNotNull() & F.col(quoted(label)).isNotNull())
    known = known.select(
        F.col(quoted(vec_id)).cast("long").alias("id"),
        F.xxhash64(F.col(quoted(label)).cast("string")).alias("label"),
        F.transform(F.col(quoted(vector)), lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = stored(known, "vectors")
    shape = rows.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    parts = max(1, vectors.sparkSession.sparkContext.defaultParallelism, -(-shape.n * shape.width // PART_VALUES))
    anchors = stored(_clustered(rows.where("is_anchor").drop("is_anchor"), shape.width), "anchors")
    rows = rows.drop("is_anchor")

    every = anchors.withColumn("ceilings", F.array(F.lit(float("inf"))))
    near = _best_of_parts(rows, parts, shape.width, every, positives, None).select("anchor", F.col("id").alias("positive"), "score")
    near = stored(near, "positives")
    ceilings = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("ceilings"))
    hard = _best_of_parts(rows, parts, shape.width, anchors.join(ceilings, "id"), negatives, least_percent)
    hard = hard.select("anchor", F.col("ceiling").alias("score"), "rank", F.col("id").alias("negative"), F.col("score").alias("negative_score"))
    return near.join(hard, ["anchor", "score"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("negative").alias("negative_id"),
        F.col("score").cast("long").alias("positive_score"),
        F.col("negative_score").cast("long").alias("negative_score"),
    )
