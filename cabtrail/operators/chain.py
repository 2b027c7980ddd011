"""Trips by exact endpoint matching, whatever the time.

The rule, within each ``(taxi_id, is_full)`` group: every segment starts as
its own piece in a queue ordered by time.  Repeatedly take the first piece A
and look, in queue order, for the first remaining piece B that A extends: B's
end is A's start (A goes after B) or B's start is A's end (A goes before B);
when both hold for the same B, A goes after it.  The merged piece keeps B's
place.  A piece that matches nothing is a finished trip.

Pieces only ever merge with pieces that share an exact point, so the rule
never crosses a connected component of the "end point equals start point"
graph, and running it per component gives the same trips as running it over
the whole group.  The plan therefore:

1. finds the components with union-find inside each cab's time slice, then
   joins slice-local components that share a point by distributed label
   propagation (needed only for hot cabs cut into several slices);
2. hash-partitions segments by component, sorts within partitions, and runs
   the queue rule component by component in one pandas pass per partition,
   with point indexes instead of the quadratic scan;
3. numbers trips per group by the queue position of their first segment with
   a sliced running count, so a hot cab never lands in one task.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrail.operators.chunking import DEFAULT_ROWS_PER_CHUNK, plan_slices, sliced, with_running_count
from cabtrail.operators.stitch import TIME_ORDER
from cabtrail.operators.summarize import summarize_trips
from cabtrail.session import checkpoint_root

POINT = ["taxi_id", "is_full", "lat", "lon"]


def _incidence(segments: DataFrame, key: str) -> DataFrame:
    """(point, segment) rows for points that are both some segment's end and some segment's start."""
    ends = segments.select(
        key, "taxi_id", "is_full", F.col("end_lat").alias("lat"), F.col("end_lon").alias("lon"),
        F.lit(True).alias("_in"), F.lit(False).alias("_out"),
    )
    starts = segments.select(
        key, "taxi_id", "is_full", F.col("start_lat").alias("lat"), F.col("start_lon").alias("lon"),
        F.lit(False).alias("_in"), F.lit(True).alias("_out"),
    )
    inc = ends.unionByName(starts)
    active = inc.groupBy(*POINT).agg(F.bool_or("_in").alias("_has_in"), F.bool_or("_out").alias("_has_out")).filter(
        F.col("_has_in") & F.col("_has_out")
    )
    return inc.join(active.select(*POINT), on=POINT, how="left_semi").select(*POINT, key).distinct()


def _sorted_groups(batches, group_cols: list[str], fn):
    """Applies ``fn`` to each group of a partition sorted by ``group_cols``.

    Arrow batches can split a group; its rows are held back and joined to the
    next batch, so only one group at a time spans batches.
    """
    pending = None
    for pdf in batches:
        if pending is not None and len(pending):
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if not len(pdf):
            continue
        grp = pdf[group_cols]
        is_last = (grp == grp.iloc[-1]).all(axis=1).to_numpy()
        pending = pdf[is_last].reset_index(drop=True)
        done = pdf[~is_last].reset_index(drop=True)
        if len(done):
            yield fn(done)
    if pending is not None and len(pending):
        yield fn(pending)


def _group_bounds(pdf: pd.DataFrame, group_cols: list[str]) -> list[int]:
    grp = pdf[group_cols]
    changed = (grp.iloc[1:].to_numpy() != grp.iloc[:-1].to_numpy()).any(axis=1)
    return [0] + (np.flatnonzero(changed) + 1).tolist() + [len(pdf)]


def _local_components(pdf: pd.DataFrame, group_cols: list[str], key: str) -> pd.DataFrame:
    """Union-find over each group: a point that is both an end and a start joins
    every segment touching it.  Linear in the group, even at busy points."""
    keys = pdf[key].tolist()
    starts = list(zip(pdf["start_lat"].tolist(), pdf["start_lon"].tolist()))
    ends = list(zip(pdf["end_lat"].tolist(), pdf["end_lon"].tolist()))
    parent = list(range(len(pdf)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def union(i: int, j: int) -> None:
        a, b = find(i), find(j)
        if a != b:
            if keys[a] < keys[b]:
                parent[b] = a
            else:
                parent[a] = b

    bounds = _group_bounds(pdf, group_cols)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        first_start: dict = {}
        for i in range(lo, hi):
            first_start.setdefault(starts[i], i)
        for i in range(lo, hi):
            j = first_start.get(ends[i])
            if j is not None:
                union(i, j)
        end_points = set(ends[lo:hi])
        for i in range(lo, hi):
            # Segments starting at one point are linked only through a segment
            # ending there.
            if starts[i] in end_points:
                union(i, first_start[starts[i]])
    return pdf.assign(_local=pd.Series([keys[find(i)] for i in range(len(pdf))], dtype="int64"))


def endpoint_components(
    segments: DataFrame,
    *,
    key: str = "segment_id",
    order: list[str] | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Adds ``component_id``: the smallest ``key`` of the segment's connected component.

    Two segments of one ``(taxi_id, is_full)`` group are linked when one's end
    point exactly equals the other's start point; links are undirected and
    transitive.

    Union-find inside each cab's time slice (see
    :mod:`cabtrail.operators.chunking`) links every exact match within the
    slice in one pass; a cab of ordinary size is one slice, so its components
    are final there.  Only points shared by two slice-local components can
    join them, and label propagation runs over those (point, component) pairs
    alone, a table far smaller than the segments.  Each round hooks every
    local component to the smallest label at its shared points and then
    follows labels once more (pointer jumping), so long paths collapse in
    logarithmically many rounds.  Labels are checkpointed to the shared checkpoint folder
    every round, and the loop runs until no label changes.
    """
    checkpoint_root(segments.sparkSession)
    order = order or TIME_ORDER
    coords = ["start_lat", "start_lon", "end_lat", "end_lon"]
    base = segments.select(key, "taxi_id", "is_full", *coords, order[0])
    slices = plan_slices(base, ts_col=order[0], rows_per_chunk=rows_per_chunk)
    group_cols = ["taxi_id", "is_full", "chunk"]
    local_schema = T.StructType(
        [base.schema[key], base.schema["taxi_id"], base.schema["is_full"], T.StructField("chunk", T.LongType()),
         *[base.schema[c] for c in coords], T.StructField("_local", T.LongType())]
    )
    runs = (
        sliced(base, slices, ts_col=order[0])
        .select(key, "taxi_id", "is_full", "chunk", *coords)
        .repartition(*group_cols)
        .sortWithinPartitions(*group_cols)
        .mapInPandas(
            lambda it: _sorted_groups(it, group_cols, lambda pdf: _local_components(pdf, group_cols, key)),
            schema=local_schema,
        )
        .select(key, F.col("_local").alias("_run"))
        .checkpoint()
    )
    if slices.empty:
        # Every cab is a single slice, so the local components are final.
        return segments.join(runs.withColumnRenamed("_run", "component_id"), on=key, how="left")
    # Only cabs cut into slices have components left to join.
    cut = base.join(slices.table.select("taxi_id").distinct(), on="taxi_id", how="left_semi")
    pairs = _incidence(cut, key).join(runs, on=key).select(*POINT, "_run").distinct()
    bridges = pairs.groupBy(*POINT).agg(F.count("*").alias("_runs")).filter(F.col("_runs") > 1)
    edges = pairs.join(bridges.select(*POINT), on=POINT, how="left_semi").checkpoint()
    labels = edges.select("_run").distinct().withColumn("label", F.col("_run")).checkpoint()
    while True:
        # Hook: every run takes the smallest label among runs sharing a point.
        point_min = edges.join(labels, on="_run").groupBy(*POINT).agg(F.min("label").alias("_pl"))
        offered = edges.join(point_min, on=POINT).groupBy("_run").agg(F.min("_pl").alias("_offer"))
        hooked = labels.join(offered, on="_run", how="left").select(
            "_run", F.least(F.col("label"), F.coalesce(F.col("_offer"), F.col("label"))).alias("_hooked"), "label"
        )
        # Shortcut: follow the new label once more (pointer jumping), which
        # halves the remaining distance to the component's root every round.
        parents = hooked.select(F.col("_run").alias("_p"), F.col("_hooked").alias("_p_label"))
        updated = hooked.join(parents, F.col("_hooked") == F.col("_p"), how="left").select(
            "_run",
            F.least(F.col("_hooked"), F.coalesce(F.col("_p_label"), F.col("_hooked"))).alias("label"),
            F.col("label").alias("_old"),
        ).checkpoint()
        changed = updated.filter(F.col("label") < F.col("_old")).count()
        labels = updated.drop("_old")
        if changed == 0:
            break
    component = runs.join(labels, on="_run", how="left").select(
        key, F.coalesce(F.col("label"), F.col("_run")).alias("component_id")
    )
    return segments.join(component, on=key, how="left")


def endpoint_chain_components(segments: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Connected chains of each cab's moving segments, per occupancy.

    Standing segments (start equals end) are left out.  Returns
    ``segment_id, taxi_id, is_full, component_id, component_size``.
    """
    moving = segments.filter((F.col("start_lat") != F.col("end_lat")) | (F.col("start_lon") != F.col("end_lon")))
    comp = endpoint_components(moving, key="segment_id", rows_per_chunk=rows_per_chunk)
    sizes = comp.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return comp.join(sizes, on="component_id").select(
        "segment_id", "taxi_id", "is_full", "component_id", "component_size"
    )


def _queue_rule(start_pt: list, end_pt: list) -> tuple[list[int], list[int]]:
    """Runs the queue rule over one component given in queue order.

    Returns, per position, the position of its trip's first segment and its
    1-based place in the trip.  Pieces are linked lists of positions; per
    point, heaps of queue positions of live pieces starting or ending there
    find the first matching piece in O(log n), and stale entries are dropped
    lazily.
    """
    n = len(start_pt)
    start_pt = list(start_pt)
    end_pt = list(end_pt)
    alive = [True] * n
    head = list(range(n))
    tail = list(range(n))
    nxt = [-1] * n
    by_end: dict = {}
    by_start: dict = {}
    for i in range(n):
        by_end.setdefault(end_pt[i], []).append(i)
        by_start.setdefault(start_pt[i], []).append(i)

    def first_live(index: dict, pt, points: list) -> int | None:
        h = index.get(pt)
        while h:
            b = h[0]
            if alive[b] and points[b] == pt:
                return b
            heapq.heappop(h)
        return None

    finished = []
    for a in range(n):
        if not alive[a]:
            continue
        alive[a] = False
        after = first_live(by_end, start_pt[a], end_pt)
        before = first_live(by_start, end_pt[a], start_pt)
        if after is None and before is None:
            finished.append(a)
            continue
        if before is None or (after is not None and after <= before):
            b = after
            nxt[tail[b]] = head[a]
            tail[b] = tail[a]
            end_pt[b] = end_pt[a]
            heapq.heappush(by_end.setdefault(end_pt[b], []), b)
        else:
            b = before
            nxt[tail[a]] = head[b]
            head[b] = head[a]
            start_pt[b] = start_pt[a]
            heapq.heappush(by_start.setdefault(start_pt[b], []), b)

    first = [0] * n
    seq = [0] * n
    for a in finished:
        pos, s = head[a], 1
        while pos != -1:
            first[pos] = head[a]
            seq[pos] = s
            s += 1
            pos = nxt[pos]
    return first, seq


def _label_sorted(pdf: pd.DataFrame, group_cols: list[str], key: str) -> pd.DataFrame:
    n = len(pdf)
    bounds = _group_bounds(pdf, group_cols)
    starts = list(zip(pdf["start_lat"].tolist(), pdf["start_lon"].tolist()))
    ends = list(zip(pdf["end_lat"].tolist(), pdf["end_lon"].tolist()))
    keys = pdf[key].tolist()
    head_key = [0] * n
    seq = [0] * n
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        first, s = _queue_rule(starts[lo:hi], ends[lo:hi])
        for i in range(hi - lo):
            head_key[lo + i] = keys[lo + first[i]]
            seq[lo + i] = s[i]
    return pdf.assign(_head=pd.Series(head_key, dtype="int64"), seq=pd.Series(seq, dtype="int64"))


def chain_labels(
    segments: DataFrame,
    *,
    key: str = "segment_id",
    order: list[str] | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Adds ``trip_no`` and ``seq`` by the endpoint-matching rule.

    ``segments`` needs a unique long ``key``, ``taxi_id``, ``is_full``, the
    coordinates and the ``order`` columns (a total order within a cab).
    Components are hash-partitioned and sorted within partitions, then one
    pandas pass per partition runs the queue rule component by component.
    """
    order = order or TIME_ORDER
    group_cols = ["taxi_id", "is_full", "component_id"]
    comp = endpoint_components(segments, key=key, order=order, rows_per_chunk=rows_per_chunk)
    schema = T.StructType(
        comp.schema.fields + [T.StructField("_head", T.LongType()), T.StructField("seq", T.LongType())]
    )
    sort_cols = group_cols + [c for c in order if c not in group_cols]
    if key not in sort_cols:
        sort_cols.append(key)
    chained = (
        comp.repartition(*group_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInPandas(
            lambda it: _sorted_groups(it, group_cols, lambda pdf: _label_sorted(pdf, group_cols, key)), schema=schema
        )
        .checkpoint()
    )
    # Number trips per (cab, occupancy) by the queue position of their first segment.
    heads = chained.filter(F.col("seq") == 1).select(
        F.col(key).alias("_head"), "taxi_id", "is_full", *[c for c in order if c != key], F.col(key).alias("_order_key")
    ).withColumn("_group", F.col("taxi_id").cast("bigint") * F.lit(2) + F.col("is_full").cast("bigint"))
    head_order = [c for c in order if c != key] + ["_order_key"]
    slices = plan_slices(heads, key="_group", ts_col=order[0], rows_per_chunk=rows_per_chunk)
    numbered = with_running_count(
        sliced(heads.withColumn("_one", F.lit(True)), slices, ts_col=order[0]),
        slices,
        "_one",
        "trip_no",
        key="_group",
        order=head_order,
    ).select("_head", "trip_no")
    return chained.join(numbered, on="_head", how="left").drop("_head")


def chain_trips(
    segments: DataFrame, *, key: str = "segment_key", order: list[str] | None = None, too_fast_rule: str = "all"
) -> DataFrame:
    """One row per trip of the endpoint-matching rule, with merged measures and flags."""
    labelled = chain_labels(segments, key=key, order=order)
    return summarize_trips(labelled, keys=("taxi_id", "is_full", "trip_no"), too_fast_rule=too_fast_rule)
