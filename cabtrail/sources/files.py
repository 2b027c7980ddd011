"""File-level readers and writers of the fleet's text layouts.

These take paths: text files or folders of them (Spark skips names starting
with ``_`` or ``.``), or Parquet line tables of ``file_name, line_no, line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.sources.endpoints import read_trip_endpoints
from cabtrail.sources.segment_log import read_segments, read_text_lines
from cabtrail.sources.stored_trips import read_stored_trips
from cabtrail.sources.writers import (
    write_daily_report,
    write_dated_fares,
    write_distribution,
    write_total_report,
    write_trip_lines,
    write_typed,
)

REPORT_LAYOUTS = ("distribution", "total", "dated_fares", "daily")


def _lines(spark: SparkSession, path: str, lines_table: bool) -> DataFrame:
    return spark.read.parquet(path) if lines_table else read_text_lines(spark, path)


def read_segment_log(spark: SparkSession, path: str, lines_table: bool = False) -> DataFrame:
    """Typed segments of segment log files; malformed lines are dropped and the job goes on."""
    return read_segments(_lines(spark, path, lines_table))


def drop_malformed(parsed: DataFrame, required: list[str]) -> DataFrame:
    """Keeps rows whose ``required`` parsed columns are all non-NULL.

    The parsers return NULL for any field they do not accept, so this is the
    whole validity rule for a record.
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return parsed.filter(cond)


def read_endpoint_files(spark: SparkSession, path: str, lines_table: bool = False) -> DataFrame:
    """Four endpoint coordinates of every line of trip endpoint files; a bad line fails the job."""
    return read_trip_endpoints(_lines(spark, path, lines_table))


def write_trips(trips: DataFrame, path: str, format: str = "text") -> None:
    """Stores trips: the ten-field text layout, or Parquet with every column (path length included)."""
    if format == "text":
        write_trip_lines(trips, path)
    elif format == "parquet":
        write_typed(trips, path)
    else:
        raise ValueError("format must be 'text' or 'parquet'")


def read_trips(spark: SparkSession, path: str, format: str = "text") -> DataFrame:
    """Reloads stored trips, keeping their flags and recomputing ``distance_km`` from the endpoints."""
    if format == "text":
        return read_stored_trips(read_text_lines(spark, path), listed_files=True)
    if format == "parquet":
        return spark.read.parquet(path)
    raise ValueError("format must be 'text' or 'parquet'")


def write_report(df: DataFrame, path: str, layout: str) -> None:
    """Writes a result as text, replacing earlier output.

    Layouts: ``distribution`` (``distance count`` lines), ``total`` (total then
    count on two lines), ``dated_fares`` (``date<TAB>fare`` grouped by date) and
    ``daily`` (``date<TAB>revenue<TAB>count``).
    """
    if layout == "distribution":
        write_distribution(df, path, count_col=[c for c in df.columns if c != "distance_km"][0])
    elif layout == "total":
        write_total_report(df, path)
    elif layout == "dated_fares":
        write_dated_fares(df, path)
    elif layout == "daily":
        write_daily_report(df, path)
    else:
        raise ValueError(f"layout must be one of {REPORT_LAYOUTS}")
