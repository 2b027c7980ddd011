"""One segment history out of the feed and the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDENTITY = ["taxi_id", "start_ts", "start_lat", "start_lon", "end_ts", "end_lat", "end_lon"]


def merged_history(feed: DataFrame, logged: DataFrame) -> DataFrame:
    """One row per distinct segment of both sources, told apart by cab, times and coordinates.

    ``end_status`` is the least one that the feed gives, or else the logs.
    ``segment_id`` is the feed's least id.  ``feed_rows`` and ``log_rows`` count
    the rows behind a segment.  Copies collapse before the shuffle.
    """
    no_id = F.lit(None).cast("bigint").alias("segment_id")
    both = feed.select(*IDENTITY, "end_status", "segment_id", F.lit(True).alias("_fed")).unionByName(
        logged.select(*IDENTITY, "end_status", no_id, F.lit(False).alias("_fed"))
    )
    status = lambda fed: F.min(F.when(F.col("_fed") == fed, F.col("end_status")))
    return both.groupBy(*IDENTITY).agg(
        F.coalesce(status(True), status(False)).alias("end_status"),
        F.min("segment_id").alias("segment_id"),
        F.count(F.when(F.col("_fed"), 1)).alias("feed_rows"),
        F.count(F.when(~F.col("_fed"), 1)).alias("log_rows"),
    )
