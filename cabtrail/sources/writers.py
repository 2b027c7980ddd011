"""Sinks: text layouts of the stored trips and reports, and typed tables.

Every writer replaces earlier output at its path.  Spark's commit protocol
stages task output and publishes it on job commit, so a rerun after a stop
leaves neither partial nor doubled files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIP_LINE_FIELDS = [
    "taxi_id",
    "duration_h",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "is_full",
    "too_fast",
    "near_airport",
    "start_ts",
]


def _text(col: str) -> F.Column:
    # Casting a wall-clock timestamp to text gives yyyy-MM-dd HH:mm:ss for whole
    # seconds without any time-zone conversion.
    return F.col(col).cast("string")


def trip_lines(trips: DataFrame) -> DataFrame:
    """The ten-field comma-separated line of each trip, as a ``value`` column."""
    return trips.select(F.concat_ws(",", *[_text(c) for c in TRIP_LINE_FIELDS]).alias("value"))


def write_trip_lines(trips: DataFrame, path: str) -> None:
    """Stores trips in the ten-field text layout."""
    trip_lines(trips).write.mode("overwrite").text(path)


def gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Brings the rows of each table partition together, so that the number of files follows the data's size.

    Adaptive execution splits a large partition over several tasks and lets small ones share one.
    """
    return df.hint("rebalance", *map(F.col, partition_by))


def write_typed(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Stores a typed table as Parquet, optionally partitioned.

    With ``dynamic``, only the partitions present in ``df`` are replaced.
    """
    writer = (gathered(df, partition_by) if partition_by else df).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_total_report(total: DataFrame, path: str) -> None:
    """Two text lines: the total revenue, then the trip count (one small file)."""
    lines = total.select(
        F.explode(F.array(F.col("total_revenue").cast("string"), F.col("trip_count").cast("string"))).alias("value")
    )
    lines.coalesce(1).write.mode("overwrite").text(path)


def in_date_order(fares: DataFrame, files: int | None = None) -> DataFrame:
    """Dated fares dealt out so that each written file holds a date's rows together, dates ascending.

    Range partitioning on ``(service_date, fare)`` keeps files balanced even
    when one date dominates: a busy date may span neighbouring files, each
    still ordered by date.
    """
    n = files or fares.sparkSession.sparkContext.defaultParallelism
    return fares.repartitionByRange(n, "service_date", "fare").sortWithinPartitions("service_date", "fare")


def write_dated_fares(fares: DataFrame, path: str, files: int | None = None) -> None:
    """``yyyy-MM-dd<TAB>fare`` lines, each date's lines together and dates ascending in every file."""
    in_date_order(fares, files).select(F.concat_ws("\t", _text("service_date"), _text("fare")).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def write_daily_report(daily: DataFrame, path: str) -> None:
    """``yyyy-MM-dd<TAB>revenue<TAB>count`` lines in date order (one row per calendar day)."""
    lines = daily.orderBy("service_date").select(
        F.concat_ws("\t", _text("service_date"), _text("revenue"), _text("trip_count")).alias("value")
    )
    lines.coalesce(1).write.mode("overwrite").text(path)


def write_distribution(dist: DataFrame, path: str, count_col: str = "trip_count") -> None:
    """``distance count`` lines, one per distinct distance."""
    dist.select(F.concat_ws(" ", _text("distance_km"), _text(count_col)).alias("value")).write.mode(
        "overwrite"
    ).text(path)
