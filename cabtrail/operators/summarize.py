"""Collapse labelled segments into one row per trip.

Measures and flags are merged from the segments, never recomputed for the
trip: duration and path length are sums, ``too_fast`` holds when every segment
is too fast (or any, under ``too_fast_rule="any"``) and ``near_airport`` when
some segment is near.  ``distance_km`` is the straight line from the trip's
start to its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.geo import segment_distance_km

TOO_FAST_RULES = ("all", "any")

TRIP_COLUMNS = [
    "taxi_id",
    "trip_no",
    "is_full",
    "start_ts",
    "end_ts",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "duration_h",
    "path_km",
    "distance_km",
    "segment_count",
    "too_fast",
    "near_airport",
]


def summarize_trips(
    labelled: DataFrame,
    *,
    keys: tuple[str, ...] = ("taxi_id", "trip_no"),
    too_fast_rule: str = "all",
    more: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per trip of segments labelled with ``trip_no`` and ``seq``.

    ``more`` names further aggregates, which follow the trip's columns.  A hash aggregate with a map-side partial step: the shuffle carries one row
    per trip fragment, not one per segment.
    """
    if too_fast_rule not in TOO_FAST_RULES:
        raise ValueError(f"too_fast_rule must be one of {TOO_FAST_RULES}, not {too_fast_rule!r}")
    merge_fast = F.bool_and if too_fast_rule == "all" else F.bool_or
    aggs = [
        F.min_by("start_ts", "seq").alias("start_ts"),
        F.max_by("end_ts", "seq").alias("end_ts"),
        F.min_by("start_lat", "seq").alias("start_lat"),
        F.min_by("start_lon", "seq").alias("start_lon"),
        F.max_by("end_lat", "seq").alias("end_lat"),
        F.max_by("end_lon", "seq").alias("end_lon"),
        F.sum("duration_h").alias("duration_h"),
        F.sum("distance_km").alias("path_km"),
        F.count("*").alias("segment_count"),
        merge_fast("too_fast").alias("too_fast"),
        F.bool_or("near_airport").alias("near_airport"),
    ]
    if "is_full" not in keys:
        aggs.insert(0, F.bool_or("is_full").alias("is_full"))
    more = more or {}
    aggs += [column.alias(name) for name, column in more.items()]
    trips = labelled.groupBy(*keys).agg(*aggs).withColumn("distance_km", segment_distance_km())
    return trips.select(*TRIP_COLUMNS, *more)
