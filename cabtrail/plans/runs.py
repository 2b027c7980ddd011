"""The jobs run over a folder of fleet tables, each a function of ``(spark, folder)``.

Raw text arrives as line tables (``segment_lines``, ``endpoint_lines``,
``trip_lines``: file name, line number and text).  Job outputs go to a fresh
folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``);
each function returns its headline result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators.audit import stored_trip_file_audit as _file_audit
from cabtrail.operators import revenue
from cabtrail.plans import jobs
from cabtrail.operators.history import merged_history
from cabtrail.operators.repair import repair_gps_jumps
from cabtrail.operators.sketches import rolling_active_cabs, store_cab_sketches
from cabtrail.plans.pipelines import feed_moving_airport_trips, feed_slices, metric_segments
from cabtrail.plans.tables import table
from cabtrail.session import scratch_path
from cabtrail.sources.endpoints import read_trip_endpoints as _endpoints
from cabtrail.sources.feed import clean_feed, quarantined_deliveries, valid_segments
from cabtrail.sources.segment_log import malformed_segment_lines as _malformed
from cabtrail.sources.segment_log import read_segments as _segments
from cabtrail.sources.stored_trips import read_stored_trips as _stored
from cabtrail.sources.writers import in_date_order, write_typed


def _out(spark: SparkSession, job: str) -> str:
    return scratch_path(spark, "runs", job)


def _written(df: DataFrame, path: str) -> DataFrame:
    write_typed(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Typed segments of the valid segment log lines."""
    return _segments(table(spark, folder, "segment_lines"))


def malformed_segment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Segment log lines the parser rejects, unchanged, written to a quarantine table."""
    return _written(_malformed(table(spark, folder, "segment_lines")), _out(spark, "malformed_segment_lines"))


def segment_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed deliveries that cannot form a segment, with the reason, written to a quarantine table."""
    return _written(quarantined_deliveries(table(spark, folder, "gps_segments")), _out(spark, "segment_feed_quarantine"))


def fares_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Service date and fare of each moving airport trip, written with the dates of each file in order."""
    fares = revenue.fares_by_date(feed_moving_airport_trips(spark, folder))
    return _written(in_date_order(fares), _out(spark, "fares_by_date"))


def read_trip_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoint coordinates of every trip endpoint line; any bad line fails."""
    return _endpoints(table(spark, folder, "endpoint_lines"))


def read_stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ten-field trip lines reloaded as typed trips."""
    return _stored(table(spark, folder, "trip_lines"))


def stored_trip_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored trip file: lines, valid lines, skipped or not, cut-off last line."""
    return _file_audit(table(spark, folder, "trip_lines"))


def distance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per exact distance over the endpoint lines, written as ``distance count`` lines."""
    return jobs.distance_report(table(spark, folder, "endpoint_lines"), _out(spark, "distance_report"))


def segment_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed segment table and quarantine from the segment logs; per-file accounting."""
    root = _out(spark, "segment_log_ingest")
    return jobs.segment_log_ingest(table(spark, folder, "segment_lines"), f"{root}/segments", f"{root}/rejected")


def segment_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean segment table by service date and the feed quarantine; returns the clean table."""
    root = _out(spark, "segment_feed_ingest")
    jobs.segment_feed_ingest(table(spark, folder, "gps_segments"), f"{root}/segments", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/segments").select(
        "segment_id", "taxi_id", "start_ts", "start_lat", "start_lon", "start_status",
        "end_ts", "end_lat", "end_lon", "end_status", "received_at", "service_date",
    )


def trip_reconstruction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied trips rebuilt from the segment logs and stored as ten-field text."""
    return jobs.trip_reconstruction_job(table(spark, folder, "segment_lines"), _out(spark, "trips"))


def airport_total_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total airport revenue over the stored trip files."""
    return jobs.airport_total_revenue_job(_stored(table(spark, folder, "trip_lines")), _out(spark, "total"))


def revenue_over_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dated fares of moving airport trips over the stored trip files."""
    return jobs.revenue_over_time_job(_stored(table(spark, folder, "trip_lines")), _out(spark, "over_time"))


def daily_airport_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily airport revenue over the stored trip files."""
    return jobs.daily_airport_revenue_job(_stored(table(spark, folder, "trip_lines")), _out(spark, "daily"))


def airport_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Segment logs to stored trips, then total and dated airport revenue."""
    root = _out(spark, "airport_revenue_report")
    return jobs.airport_revenue_report(
        spark, table(spark, folder, "segment_lines"), f"{root}/trips", f"{root}/total", f"{root}/over_time"
    ).daily


def airport_revenue_options_report(spark: SparkSession, folder: str) -> DataFrame:
    """Airport revenue from the segment logs under the alternative readings."""
    root = _out(spark, "airport_revenue_options_report")
    return jobs.airport_revenue_options_report(
        spark, table(spark, folder, "segment_lines"), f"{root}/trips", f"{root}/total"
    )


def chained_trip_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Airport revenue from the segment logs with endpoint-matching trips."""
    root = _out(spark, "chained_trip_revenue_report")
    return jobs.chained_trip_revenue_report(
        spark, table(spark, folder, "segment_lines"), f"{root}/trips", f"{root}/total"
    )


def gps_jump_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The segment feed without GPS jumps that a single plausible segment bridges, written as a table."""
    repaired = repair_gps_jumps(metric_segments(spark, folder), feed_slices(spark, folder))
    return _written(repaired, _out(spark, "gps_jump_repair"))


def segment_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One history of all segments of the feed and the raw logs without repeats, written as a table."""
    history = merged_history(valid_segments(table(spark, folder, "gps_segments")), read_segments(spark, folder))
    return _written(history, _out(spark, "segment_history"))


def cab_sketches_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly active cabs per day, from small daily summaries that are stored for later questions."""
    return rolling_active_cabs(store_cab_sketches(clean_feed(table(spark, folder, "gps_segments")), _out(spark, "cab_sketches")))
