"""Audits of raw inputs: per-file line accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.sources.segment_log import parse_segment_lines
from cabtrail.sources.stored_trips import parse_trip_lines


def segment_log_file_report(lines: DataFrame) -> DataFrame:
    """Per log file: lines, lines kept and lines rejected by the segment parser."""
    return (
        parse_segment_lines(lines)
        .groupBy("file_name")
        .agg(F.count("*").alias("line_count"), F.count(F.when(F.col("is_valid"), 1)).alias("valid_count"))
        .withColumn("rejected_count", F.col("line_count") - F.col("valid_count"))
    )


def stored_trip_file_audit(lines: DataFrame) -> DataFrame:
    """Per stored trip file: lines, valid lines, whether readers skip it, and a cut-off last line."""
    parsed = parse_trip_lines(lines)
    last = F.max_by(F.struct(F.col("is_valid"), (F.col("line") != F.lit("")).alias("filled")), F.col("line_no"))
    return (
        parsed.groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count(F.when(F.col("is_valid"), 1)).alias("valid_lines"),
            F.bool_or("is_hidden").alias("ignored"),
            last.alias("_last"),
        )
        .withColumn("truncated_last", ~F.col("_last.is_valid") & F.col("_last.filled"))
        .select("file_name", "lines", "valid_lines", "ignored", "truncated_last")
    )
