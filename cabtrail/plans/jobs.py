"""File-to-file jobs: raw logs in, stored trips and text reports out.

Each job takes its inputs as DataFrames of lines (``file_name, line_no,
line``) or typed rows and its outputs as paths, replaces earlier output, and
returns the DataFrame of its headline result.  Chained stages run in order and
the first failure raises, so a caller (see :mod:`cabtrail.plans.cli`) stops
there with a non-zero exit.  Stages that feed later ones go through written
tables, which also cuts the lineage a lost executor would have to replay.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.operators.chain import chain_trips
from cabtrail.operators.chunking import plan_slices
from cabtrail.operators.distribution import distance_distribution
from cabtrail.operators.audit import segment_log_file_report
from cabtrail.operators.metrics import with_segment_metrics
from cabtrail.operators.revenue import (
    airport_trips,
    daily_revenue,
    fares_by_date,
    moving_airport_trips,
    occupied_trips,
    total_revenue,
)
from cabtrail.operators.stitch import label_trips
from cabtrail.operators.summarize import summarize_trips
from cabtrail.functions.geo import segment_distance_km
from cabtrail.functions.times import service_date
from cabtrail.session import checkpoint_root, scratch_path
from cabtrail.sources.endpoints import read_trip_endpoints
from cabtrail.sources.feed import clean_feed, quarantined_deliveries
from cabtrail.sources.segment_log import parse_segment_lines, read_segments, read_text_lines
from cabtrail.sources.stored_trips import read_stored_trips
from cabtrail.sources.files import read_trips, write_trips
from cabtrail.sources.writers import (
    write_daily_report,
    write_dated_fares,
    write_distribution,
    write_total_report,
    write_trip_lines,
    write_typed,
)

# Raw logs carry no segment id: a cab's segments are ordered by time, then by
# the remaining parsed fields, then by their position in the logs.
LINE_ORDER = [
    "start_ts",
    "end_ts",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "end_status",
    "file_name",
    "line_no",
]

STORED_TRIP_COLUMNS = [
    "taxi_id",
    "trip_no",
    "start_ts",
    "duration_h",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "is_full",
    "too_fast",
    "near_airport",
]


def _computed_once(df: DataFrame, job: str) -> DataFrame:
    """Stores a result below the checkpoint folder and reads it back, so that each later use costs a read only."""
    path = scratch_path(df.sparkSession, "results", job)
    write_typed(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def line_segments(lines: DataFrame, *, geometry: str = "line") -> DataFrame:
    """Valid segments of raw log lines, with measures and flags."""
    return with_segment_metrics(read_segments(lines), geometry=geometry)


def reconstruct_trips(lines: DataFrame, *, geometry: str = "line", too_fast_rule: str = "all") -> DataFrame:
    """All trips of raw log lines, stitched per cab in time order."""
    segments = line_segments(lines, geometry=geometry)
    slices = plan_slices(segments)
    labelled = label_trips(segments, slices, order=LINE_ORDER)
    return summarize_trips(labelled, too_fast_rule=too_fast_rule)


def trip_reconstruction_job(lines: DataFrame, trips_out: str, **options) -> DataFrame:
    """Stitches trips from raw logs and stores the occupied ones as ten-field text."""
    occupied = _computed_once(occupied_trips(reconstruct_trips(lines, **options)).select(*STORED_TRIP_COLUMNS), "trips")
    write_trip_lines(occupied, trips_out)
    return occupied


def stored_trips(spark: SparkSession, trips_path: str) -> DataFrame:
    """Reads stored ten-field trip files back; hidden and temporary files are skipped."""
    return read_stored_trips(read_text_lines(spark, trips_path), listed_files=True)


def airport_total_revenue_job(trips: DataFrame, total_out: str) -> DataFrame:
    """Total revenue and count of airport trips over stored trips; writes two text lines."""
    total = total_revenue(airport_trips(trips))
    write_total_report(total, total_out)
    return total


def revenue_over_time_job(trips: DataFrame, over_time_out: str) -> DataFrame:
    """One ``date<TAB>fare`` line per moving airport trip, grouped and ordered by date."""
    fares = fares_by_date(moving_airport_trips(trips))
    write_dated_fares(fares, over_time_out)
    return fares


def daily_airport_revenue_job(trips: DataFrame, daily_out: str) -> DataFrame:
    """Revenue and trip count per service day of moving airport trips over stored trips."""
    daily = daily_revenue(moving_airport_trips(trips))
    write_daily_report(daily, daily_out)
    return daily


STITCHERS = ("time", "chain")


@dataclass
class RevenueResults:
    """Results of the chained revenue stages, all over the stored trips."""

    trips: DataFrame
    total: DataFrame
    fares: DataFrame
    daily: DataFrame


def rebuild_occupied_trips(
    lines: DataFrame, *, geometry: str = "line", too_fast_rule: str = "all", stitcher: str = "time"
) -> DataFrame:
    """Occupied trips of raw logs, stitched in time order or by endpoint matching."""
    if stitcher not in STITCHERS:
        raise ValueError(f"stitcher must be one of {STITCHERS}, not {stitcher!r}")
    if stitcher == "time":
        trips = reconstruct_trips(lines, geometry=geometry, too_fast_rule=too_fast_rule)
    else:
        # The checkpoint parses the logs once and fixes the keys for all later steps.
        checkpoint_root(lines.sparkSession)
        segments = line_segments(lines, geometry=geometry).withColumn("segment_key", F.monotonically_increasing_id()).checkpoint()
        trips = chain_trips(segments, key="segment_key", order=LINE_ORDER, too_fast_rule=too_fast_rule)
    return occupied_trips(trips)


def airport_revenue_report(
    spark: SparkSession,
    lines: DataFrame,
    trips_out: str,
    total_out: str,
    over_time_out: str | None = None,
    *,
    geometry: str = "line",
    too_fast_rule: str = "all",
    distance: str = "displacement",
    stitcher: str = "time",
) -> RevenueResults:
    """The chained stages: rebuild and store occupied trips, then total and dated revenue.

    Both revenue stages read the stored trips back.  Trips are stored in the
    ten-field text layout, or as typed Parquet when fares use path length,
    which that layout does not keep.  A stage that fails raises, so later
    stages never run on partial input.
    """
    trips_format = "text" if distance == "displacement" else "parquet"
    write_trips(rebuild_occupied_trips(lines, geometry=geometry, too_fast_rule=too_fast_rule, stitcher=stitcher), trips_out, trips_format)
    stored = read_trips(spark, trips_out, trips_format)
    total = total_revenue(airport_trips(stored, distance=distance))
    write_total_report(total, total_out)
    moving = moving_airport_trips(stored, distance=distance)
    fares = fares_by_date(moving)
    if over_time_out:
        write_dated_fares(fares, over_time_out)
    return RevenueResults(trips=stored, total=total, fares=fares, daily=daily_revenue(moving))


def airport_revenue_options_report(
    spark: SparkSession, lines: DataFrame, trips_out: str, total_out: str
) -> DataFrame:
    """Total airport revenue under the alternative readings: any fast segment spoils a
    trip, proximity of the segment itself, fares on path length."""
    return airport_revenue_report(
        spark, lines, trips_out, total_out, geometry="segment", too_fast_rule="any", distance="path"
    ).total


def chained_trip_revenue_report(
    spark: SparkSession, lines: DataFrame, trips_out: str, total_out: str
) -> DataFrame:
    """Total airport revenue with trips rebuilt by endpoint matching instead of time order."""
    return airport_revenue_report(spark, lines, trips_out, total_out, stitcher="chain").total


def distance_report(lines: DataFrame, out: str | None = None) -> DataFrame:
    """Trips per exact straight-line distance over endpoint files; a bad line fails the job."""
    dist = distance_distribution(read_trip_endpoints(lines).withColumn("distance_km", segment_distance_km()))
    if out:
        dist = _computed_once(dist, "distances")
        write_distribution(dist, out)
    return dist


def file_set_id(lines: DataFrame) -> int:
    """A number naming the set of input files, computed without listing them on one machine.

    Sums 64-bit hashes of the distinct file names; the same files always give
    the same number.
    """
    value = lines.select("file_name").distinct().agg(F.sum(F.xxhash64("file_name").cast("decimal(38,0)"))).first()[0]
    return int(value or 0) % (1 << 63)


def segment_log_ingest(lines: DataFrame, segments_out: str, quarantine_out: str) -> DataFrame:
    """Lands raw logs as a typed segment table partitioned by start date, plus a quarantine.

    Each run writes under its own ``ingest_batch`` partition, named after the
    set of files it read, so rerunning the same files replaces their rows.  A
    file that comes again in another set has newer rows there, and
    :func:`ingested_lines` reads only the newest of each file.  One parse feeds
    both outputs (persisted between the two writes); returns the per-file line
    accounting.
    """
    from pyspark import StorageLevel

    batch = F.lit(file_set_id(lines)).cast("bigint").alias("ingest_batch")
    run = F.lit(time.time_ns()).alias("ingested_ns")
    parsed = parse_segment_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = (
            parsed.filter("is_valid")
            .drop("line", "is_valid")
            .withColumn("service_date", service_date("start_ts"))
            .withColumns({"ingested_ns": run, "ingest_batch": batch})
        )
        write_typed(valid, segments_out, partition_by=["ingest_batch", "service_date"], dynamic=True)
        rejected = parsed.filter(~F.col("is_valid")).select("file_name", "line_no", "line", run, batch)
        write_typed(rejected, quarantine_out, partition_by=["ingest_batch"], dynamic=True)
    finally:
        parsed.unpersist()
    return segment_log_file_report(lines)


def ingested_lines(spark: SparkSession, segments_out: str, quarantine_out: str) -> tuple[DataFrame, DataFrame]:
    """Segments and rejected lines of all ingested logs, each file as its latest ingest left it."""
    tables = [spark.read.parquet(path) for path in (segments_out, quarantine_out)]
    runs = tables[0].select("file_name", "ingested_ns").unionByName(tables[1].select("file_name", "ingested_ns"))
    latest = runs.groupBy("file_name").agg(F.max("ingested_ns").alias("ingested_ns"))
    segments, rejected = (t.join(latest, ["file_name", "ingested_ns"], "left_semi") for t in tables)
    return segments, rejected


def segment_feed_ingest(feed: DataFrame, clean_out: str, quarantine_out: str) -> DataFrame:
    """Lands the feed as a clean table (one row per segment) partitioned by service date."""
    clean = clean_feed(feed)
    write_typed(clean, clean_out, partition_by=["service_date"])
    write_typed(quarantined_deliveries(feed), quarantine_out)
    return feed.sparkSession.read.schema(clean.schema).parquet(clean_out)
