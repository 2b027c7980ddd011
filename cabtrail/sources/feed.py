"""The typed segment feed: one row per delivery of a GPS segment.

A delivery can form a segment when it has both times and four finite
coordinates.  The feed re-delivers segments, so a segment is taken once per
``segment_id``: the earliest good delivery wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.geo import is_finite
from cabtrail.functions.times import service_date

FEED_COLUMNS = [
    "segment_id",
    "taxi_id",
    "start_ts",
    "start_lat",
    "start_lon",
    "start_status",
    "end_ts",
    "end_lat",
    "end_lon",
    "end_status",
    "received_at",
]

COORDINATES = ["start_lat", "start_lon", "end_lat", "end_lon"]


def good_delivery() -> F.Column:
    """True for a delivery that can form a segment."""
    cond = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    for c in COORDINATES:
        cond = cond & is_finite(c)
    return cond


def quarantine_reason() -> F.Column:
    """Why a delivery cannot form a segment, or NULL when it can."""
    no_start = F.col("start_ts").isNull() | F.col("start_lat").isNull() | F.col("start_lon").isNull()
    return (
        F.when(no_start, F.lit("no_start_fix"))
        .when(~good_delivery(), F.lit("bad_coordinate"))
    )


def earliest_delivery(feed: DataFrame, key: str = "segment_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the delivery with the smallest ``order``.

    A ``row_number() = 1`` filter lets Spark insert a group limit before the
    shuffle, so repeated deliveries collapse map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return feed.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def valid_segments(feed: DataFrame) -> DataFrame:
    """Good deliveries, one per segment (the earliest)."""
    return earliest_delivery(feed.filter(good_delivery()))


def clean_feed(feed: DataFrame) -> DataFrame:
    """Clean segment table: every feed column plus ``service_date`` of the start."""
    return valid_segments(feed).select(*FEED_COLUMNS, service_date("start_ts").alias("service_date"))


def quarantined_deliveries(feed: DataFrame) -> DataFrame:
    """Deliveries that cannot form a segment, with the reason; copies included."""
    reason = quarantine_reason()
    return feed.filter(reason.isNotNull()).select("segment_id", "received_at", "taxi_id", reason.alias("reason"))
