"""Tells apart the vehicles that share one cab id, by following exact endpoints.

A segment continues the latest earlier one that ends exactly where it starts
and that nothing has continued yet.  Only segments that touch the same point
compete, so every point is settled on its own, in one pass over its segments in
time order.  The links form chains; following them twice as far in every round
finds the first segment of each chain.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.session import checkpoint_root


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segment that each one continues, or itself, from a point's starts and ends in order.

    Only the open ends of one point are held at a time.
    """
    point, open_ends = None, []
    for batch in batches:
        found: tuple[list, list] = ([], [])
        lat, lon, ends, ident, start, end = (batch.column(name) for name in ("lat", "lon", "is_end", "segment_id", "start_ts", "end_ts"))
        rows = zip(lat.to_pylist(), lon.to_pylist(), ends.to_pylist(), ident.to_pylist(), start.cast(pa.int64()).to_pylist(), end.cast(pa.int64()).to_pylist(), strict=True)
        for at_lat, at_lon, is_end, segment, start_us, end_us in rows:
            if (at_lat, at_lon) != point:
                point, open_ends = (at_lat, at_lon), []
            if is_end:
                heapq.heappush(open_ends, (-start_us, -end_us, -segment))
            else:
                found[0].append(segment)
                found[1].append(-heapq.heappop(open_ends)[2] if open_ends else segment)
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in found], names=["segment_id", "head"])


def continued_segments(segments: DataFrame) -> DataFrame:
    """Per segment, the one that it continues as ``head``, or itself if it opens a vehicle."""
    starts = segments.select(
        F.col("start_lat").alias("lat"), F.col("start_lon").alias("lon"), F.col("start_ts").alias("_1"), F.col("end_ts").alias("_2"),
        F.col("segment_id").alias("_3"), F.lit(False).alias("is_end"), "segment_id", "start_ts", "end_ts",
    )
    # An end can be continued from its own time on, by segments later in order; nulls sort first.
    later = F.col("end_ts") > F.col("start_ts")
    ends = segments.select(
        F.col("end_lat").alias("lat"), F.col("end_lon").alias("lon"), F.greatest("start_ts", "end_ts").alias("_1"),
        F.when(~later, F.col("end_ts")).alias("_2"), F.when(~later, F.col("segment_id")).alias("_3"), F.lit(True).alias("is_end"),
        "segment_id", "start_ts", "end_ts",
    )
    # Zero has two signs but is one place.
    events = starts.unionByName(ends).withColumns({"lat": F.col("lat") + F.lit(0.0), "lon": F.col("lon") + F.lit(0.0)})
    events = events.repartition("lat", "lon").sortWithinPartitions("lat", "lon", "_1", "_2", "_3", "is_end")
    return events.drop("_1", "_2", "_3").mapInArrow(_linked, "segment_id long, head long")


def chain_heads(links: DataFrame) -> DataFrame:
    """Replaces ``head`` by the first segment of the whole chain.

    Every round doubles the distance followed; the links are checkpointed to
    the shared folder in between.
    """
    checkpoint_root(links.sparkSession)
    links = links.withColumn("done", F.col("head") == F.col("segment_id")).checkpoint()
    while not links.filter(~F.col("done")).isEmpty():
        ahead = links.select(F.col("segment_id").alias("head"), F.col("head").alias("next"), F.col("done").alias("ends"))
        moved = links.filter(~F.col("done")).join(ahead, "head").select("segment_id", F.col("next").alias("head"), F.col("ends").alias("done"))
        links = links.filter("done").unionByName(moved).checkpoint()
    return links.drop("done")


def split_shared_cab(segments: DataFrame, shared_id: int = 0) -> DataFrame:
    """The ``vehicle_id`` of every segment: the id of its vehicle's first segment.

    Every cab but ``shared_id`` is one vehicle.
    """
    shared = F.col("taxi_id") == shared_id
    heads = chain_heads(continued_segments(segments.filter(shared)))
    split = segments.filter(shared).select("segment_id", "taxi_id").join(heads, "segment_id").withColumnRenamed("head", "vehicle_id")
    others = segments.filter(~shared)
    first = others.groupBy("taxi_id").agg(F.min(F.struct("start_ts", "end_ts", "segment_id")).alias("first"))
    whole = others.select("segment_id", "taxi_id").join(first, "taxi_id").select("segment_id", "taxi_id", F.col("first.segment_id").alias("vehicle_id"))
    return split.unionByName(whole)
