"""Composed pipelines shared by the reports: feed → segments → trips → fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators.chunking import KeySlices, plan_slices
from cabtrail.operators.metrics import with_segment_metrics
from cabtrail.operators.revenue import airport_trips, moving_airport_trips, occupied_trips
from cabtrail.operators.stitch import label_trips
from cabtrail.operators.summarize import summarize_trips
from cabtrail.plans.tables import table
from cabtrail.sources.feed import valid_segments


def feed_slices(spark: SparkSession, folder: str) -> KeySlices:
    """Time slicing of hot cabs, measured on the raw feed."""
    return plan_slices(table(spark, folder, "gps_segments"))


def metric_segments(spark: SparkSession, folder: str, *, geometry: str = "line") -> DataFrame:
    """Valid feed segments (earliest delivery of each) with measures and flags."""
    return with_segment_metrics(valid_segments(table(spark, folder, "gps_segments")), geometry=geometry)


def labelled_segments(
    spark: SparkSession, folder: str, *, geometry: str = "line", slices: KeySlices | None = None
) -> DataFrame:
    """Metric segments labelled with their time-order ``trip_no`` and ``seq``."""
    slices = slices if slices is not None else feed_slices(spark, folder)
    return label_trips(metric_segments(spark, folder, geometry=geometry), slices)


def time_trips(
    spark: SparkSession,
    folder: str,
    *,
    geometry: str = "line",
    too_fast_rule: str = "all",
    slices: KeySlices | None = None,
) -> DataFrame:
    """Trips of the feed stitched in time order, occupied and empty."""
    return summarize_trips(labelled_segments(spark, folder, geometry=geometry, slices=slices), too_fast_rule=too_fast_rule)


def feed_occupied_trips(spark: SparkSession, folder: str, **options) -> DataFrame:
    return occupied_trips(time_trips(spark, folder, **options))


def feed_airport_trips(spark: SparkSession, folder: str, **options) -> DataFrame:
    return airport_trips(time_trips(spark, folder, **options))


def feed_moving_airport_trips(spark: SparkSession, folder: str, **options) -> DataFrame:
    return moving_airport_trips(time_trips(spark, folder, **options))
