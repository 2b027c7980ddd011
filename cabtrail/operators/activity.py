"""Fleet activity reports over segments and trips.

Per-cab sequential measures (shifts, chain breaks, overlaps, idle time) use
the sliced scans of :mod:`cabtrail.operators.chunking`, so a hot cab is spread
over many tasks.  Everything else is a grouped aggregate with a map-side
partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.geo import flat_distance_km
from cabtrail.functions.times import hours_between, seconds_between, service_date, truncate_to_hour
from cabtrail.operators.chunking import (
    KeySlices,
    sliced,
    with_neighbor,
    with_running_count,
    with_running_max_before,
)

TIME_ORDER = ["start_ts", "end_ts", "segment_id"]


def taxi_daily_activity(metrics: DataFrame) -> DataFrame:
    """Per cab and start date: segments, km driven and occupied, occupied hours, GPS errors."""
    full = F.col("is_full")
    return metrics.groupBy("taxi_id", service_date("start_ts").alias("service_date")).agg(
        F.count("*").alias("segment_count"),
        F.sum("distance_km").alias("driven_km"),
        F.coalesce(F.sum(F.when(full, F.col("distance_km"))), F.lit(0.0)).alias("occupied_km"),
        F.coalesce(F.sum(F.when(full & (F.col("duration_h") > 0), F.col("duration_h"))), F.lit(0.0)).alias("occupied_h"),
        F.count(F.when(F.col("too_fast"), 1)).alias("too_fast_count"),
    )


def hourly_fleet_occupancy(metrics: DataFrame) -> DataFrame:
    """Per clock hour of the start: segments, occupied segments, active cabs, occupied share."""
    return (
        metrics.groupBy(truncate_to_hour("start_ts").alias("hour_start"))
        .agg(
            F.count("*").alias("segments"),
            F.count(F.when(F.col("is_full"), 1)).alias("occupied_segments"),
            F.countDistinct("taxi_id").alias("active_taxis"),
        )
        .withColumn("occupied_share", F.col("occupied_segments") / F.col("segments"))
    )


def average_speed_by_hour(metrics: DataFrame) -> DataFrame:
    """Occupied driving speed per hour of day: total distance over total time, errors left out."""
    kept = metrics.filter(F.col("is_full") & (F.col("duration_h") > 0) & ~F.col("too_fast"))
    return kept.groupBy(F.hour("start_ts").cast("int").alias("hour_of_day")).agg(
        F.count("*").alias("segment_count"),
        (F.sum("distance_km") / F.sum("duration_h")).alias("mean_speed_kmh"),
    )


def taxi_utilization(metrics: DataFrame, max_gap_h: float = 1.0) -> DataFrame:
    """Share of on-duty time (segments of 0 to ``max_gap_h`` hours) spent occupied."""
    on_duty = metrics.filter((F.col("duration_h") > 0) & (F.col("duration_h") <= F.lit(max_gap_h)))
    return (
        on_duty.groupBy("taxi_id")
        .agg(
            F.sum("duration_h").alias("on_duty_h"),
            F.coalesce(F.sum(F.when(F.col("is_full"), F.col("duration_h"))), F.lit(0.0)).alias("occupied_h"),
        )
        .withColumn("utilization", F.col("occupied_h") / F.col("on_duty_h"))
    )


def gps_glitch_rate_by_taxi(metrics: DataFrame) -> DataFrame:
    """Per cab: too-fast, zero-duration, negative-duration and standing segments."""
    secs = seconds_between("start_ts", "end_ts")
    standing = (F.col("start_lat") == F.col("end_lat")) & (F.col("start_lon") == F.col("end_lon"))
    return (
        metrics.groupBy("taxi_id")
        .agg(
            F.count("*").alias("segment_count"),
            F.count(F.when(F.col("too_fast"), 1)).alias("too_fast_count"),
            F.count(F.when(secs == 0, 1)).alias("zero_duration_count"),
            F.count(F.when(secs < 0, 1)).alias("negative_duration_count"),
            F.count(F.when(standing, 1)).alias("stationary_count"),
        )
        .withColumn("glitch_share", F.col("too_fast_count") / F.col("segment_count"))
    )


def chain_gaps(segments: DataFrame, slices: KeySlices | None = None) -> DataFrame:
    """Segments that do not start where the cab's previous segment ended."""
    df = with_neighbor(
        sliced(segments, slices), slices, ["segment_id", "end_lat", "end_lon", "end_ts"], order=TIME_ORDER
    )
    broken = F.col("prev_segment_id").isNotNull() & (
        (F.col("prev_end_lat") != F.col("start_lat")) | (F.col("prev_end_lon") != F.col("start_lon"))
    )
    return df.filter(broken).select(
        "segment_id",
        "taxi_id",
        "prev_segment_id",
        flat_distance_km("prev_end_lat", "prev_end_lon", "start_lat", "start_lon").alias("gap_km"),
        hours_between("prev_end_ts", "start_ts").alias("gap_h"),
    )


def overlapping_segments(segments: DataFrame, slices: KeySlices | None = None) -> DataFrame:
    """Segments that start before the cab's previous segment ended."""
    df = with_neighbor(sliced(segments, slices), slices, ["segment_id", "end_ts"], order=TIME_ORDER)
    return df.filter(F.col("start_ts") < F.col("prev_end_ts")).select(
        "segment_id",
        "taxi_id",
        "prev_segment_id",
        seconds_between("start_ts", "prev_end_ts").alias("overlap_s"),
    )


def taxi_shifts(metrics: DataFrame, slices: KeySlices | None = None, break_minutes: int = 30) -> DataFrame:
    """Shifts: runs of segments with no break longer than ``break_minutes``.

    A segment opens a shift when it is the cab's first or starts more than the
    break after the latest end seen so far in the cab.
    """
    df = with_running_max_before(sliced(metrics, slices), slices, "end_ts", "_max_end", order=TIME_ORDER)
    opens = F.col("_max_end").isNull() | (seconds_between("_max_end", "start_ts") > F.lit(break_minutes * 60))
    df = df.withColumn("_opens", opens)
    df = with_running_count(df, slices, "_opens", "shift_no", order=TIME_ORDER)
    return df.groupBy("taxi_id", "shift_no").agg(
        F.min("start_ts").alias("shift_start"),
        F.max("end_ts").alias("shift_end"),
        F.count("*").alias("segment_count"),
        F.sum("distance_km").alias("driven_km"),
    )


def idle_time_between_trips(occupied: DataFrame, slices: KeySlices | None = None) -> DataFrame:
    """Per cab, waiting time from one drop-off to the next pick-up, over occupied trips."""
    order = ["start_ts", "trip_no"]
    df = with_neighbor(sliced(occupied, slices), slices, ["start_ts"], order=order, direction="next")
    gaps = df.filter(F.col("next_start_ts").isNotNull()).withColumn(
        "idle_h", hours_between("end_ts", "next_start_ts")
    )
    return gaps.groupBy("taxi_id").agg(
        F.count("*").alias("gaps"), F.avg("idle_h").alias("mean_idle_h"), F.max("idle_h").alias("max_idle_h")
    )


def midnight_crossing_trips(occupied: DataFrame) -> DataFrame:
    """Per start date: occupied trips, those ending on a later date, and their distance."""
    crosses = F.col("end_ts").cast("date") > F.col("start_ts").cast("date")
    return occupied.groupBy(service_date("start_ts").alias("service_date")).agg(
        F.count("*").alias("trips"),
        F.count(F.when(crosses, 1)).alias("crossing"),
        F.coalesce(F.sum(F.when(crosses, F.col("distance_km"))), F.lit(0.0)).alias("crossing_km"),
    )


def late_arrival_report(feed: DataFrame, late_after_h: float = 1.0) -> DataFrame:
    """Per end date over all deliveries: late ones, re-deliveries and the worst lateness.

    Counting distinct segment ids per day is exact; copies share their end
    time, so they fall on the same day.
    """
    lateness_s = seconds_between("end_ts", "received_at")
    return (
        feed.groupBy(F.col("end_ts").cast("date").alias("end_date"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count(F.when(lateness_s > F.lit(late_after_h * 3600), 1)).alias("late_deliveries"),
            F.countDistinct("segment_id").alias("_distinct"),
            (F.max(lateness_s) / F.lit(3600.0)).alias("max_lateness_h"),
        )
        .withColumn("redeliveries", F.col("deliveries") - F.col("_distinct"))
        .select("end_date", "deliveries", "late_deliveries", "redeliveries", "max_lateness_h")
    )
