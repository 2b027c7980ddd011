"""Streaming transforms of the segment feed (Structured Streaming DataFrames)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.fares import is_occupied
from cabtrail.functions.times import as_event_time, seconds_between, wall_clock_of
from cabtrail.operators.metrics import with_segment_metrics
from cabtrail.sources.feed import FEED_COLUMNS, good_delivery


def feed_source(spark, path: str, schema, max_files_per_trigger: int = 1000) -> DataFrame:
    """The feed as a file stream; ``path`` may be a folder or a glob of Parquet files."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def unique_segments(stream: DataFrame) -> DataFrame:
    """Each segment once, whatever the number or lateness of its re-deliveries.

    Exact deduplication keeps one state entry per segment id in the state
    store, which is partitioned by key.  The sessions of
    :func:`cabtrail.session.build_session` keep it on disk with RocksDB.
    """
    return stream.dropDuplicates(["segment_id"]).select(*[c for c in FEED_COLUMNS if c != "received_at"])


def hourly_segment_counts(stream: DataFrame, max_late_h: float = 2.0) -> DataFrame:
    """Counts per event-time hour of segments delivered at most ``max_late_h`` after they started.

    A segment counts if any delivery of it is timely, and later deliveries are
    ignored row by row.  No watermark is used, so neither the order of the files
    nor a start time in the future changes a count; the state holds one entry
    per segment id and one per hour.
    """
    limit = int(max_late_h * 3600)
    timely = (
        stream.filter(good_delivery())
        .filter(seconds_between("start_ts", "received_at") <= F.lit(limit))
        .withColumn("_event", as_event_time("start_ts"))
        .dropDuplicates(["segment_id"])
    )
    measured = with_segment_metrics(timely)
    return (
        measured.groupBy(F.window("_event", "1 hour"))
        .agg(
            F.count("*").alias("segments"),
            F.count(F.when(is_occupied("end_status"), 1)).alias("occupied_segments"),
            F.sum("distance_km").alias("distance_km"),
        )
        .select(wall_clock_of("window.start").alias("hour_start"), "segments", "occupied_segments", "distance_km")
    )


def latest_positions(stream: DataFrame) -> DataFrame:
    """Latest known position of each cab: its valid segment with the greatest ``(end_ts, segment_id)``.

    A streaming aggregate with one state row per cab; a late delivery of an
    older segment loses the ``max_by`` and never replaces a newer one.
    """
    latest = F.max_by(
        F.struct("segment_id", "end_ts", "end_lat", "end_lon", is_occupied("end_status").alias("is_full")),
        F.struct("end_ts", "segment_id"),
    )
    return (
        stream.filter(good_delivery())
        .groupBy("taxi_id")
        .agg(latest.alias("_p"))
        .select("taxi_id", "_p.segment_id", "_p.end_ts", "_p.end_lat", "_p.end_lon", "_p.is_full")
    )


def too_fast_alerts(stream: DataFrame) -> DataFrame:
    """One alert per valid segment whose implied speed marks a GPS error."""
    return (
        with_segment_metrics(stream.filter(good_delivery()))
        .filter("too_fast")
        .dropDuplicates(["segment_id"])
        .select("segment_id", "taxi_id", "start_ts", "distance_km", "duration_h")
    )


def windowed_counts(stream: DataFrame, window: str = "10 minutes", watermark: str = "1 hour") -> DataFrame:
    """Segment counts per event-time window (each segment once); rows behind the watermark are dropped.

    The watermark trails the greatest start time seen by ``watermark``; a
    delivery for a window older than that is left out, which keeps state
    bounded.
    """
    valid = (
        stream.filter(good_delivery())
        .withColumn("_event", as_event_time("start_ts"))
        .withWatermark("_event", watermark)
        .dropDuplicatesWithinWatermark(["segment_id"])
    )
    return (
        valid.groupBy(F.window("_event", window))
        .agg(F.count("*").alias("segments"), F.approx_count_distinct("taxi_id").alias("active_taxis"))
        .select(
            wall_clock_of("window.start").alias("window_start"),
            wall_clock_of("window.end").alias("window_end"),
            "segments",
            "active_taxis",
        )
    )

