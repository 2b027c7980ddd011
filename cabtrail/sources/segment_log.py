"""Raw segment logs: comma-separated lines, one GPS segment each.

Layout: ``taxi_id,'start',start_lat,start_lon,'start_status','end',end_lat,end_lon,'end_status'``
with times as ``yyyy-MM-dd HH:mm:ss`` in single quotes.  The start status and
any field after the ninth are ignored.  The end status is the second character
of its field, so ``'M'`` gives ``M`` and an unquoted ``NULL`` gives ``U``.

Parsing is one narrow projection; validity is a column, so one scan can feed
both the typed table and the quarantine of rejected lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.functions.parsing import evaluated_once, field, parse_finite_double, parse_int, parse_wall_clock

SEGMENT_COLUMNS = [
    "file_name",
    "line_no",
    "taxi_id",
    "start_ts",
    "start_lat",
    "start_lon",
    "end_ts",
    "end_lat",
    "end_lon",
    "end_status",
]


def parse_segment_lines(lines: DataFrame) -> DataFrame:
    """Adds the typed segment fields and an ``is_valid`` flag to a lines table.

    ``lines`` has ``file_name``, ``line_no`` and ``line``.  A line is valid when
    it has at least nine comma fields, an integer id, two exact timestamps on
    real days, four finite coordinates and an end status field of two or more
    characters.
    """
    # Only nine fields are read; the tenth element holds the rest of the line, so long junk lines are not cut into thousands of pieces.
    parts = F.split(F.col("line"), ",", 10)
    status_field = field(parts, 8)
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        F.size(parts).alias("_n_fields"),
        parse_int(field(parts, 0)).alias("taxi_id"),
        parse_wall_clock(field(parts, 1), strip_quotes=True).alias("start_ts"),
        parse_finite_double(field(parts, 2)).alias("start_lat"),
        parse_finite_double(field(parts, 3)).alias("start_lon"),
        parse_wall_clock(field(parts, 5), strip_quotes=True).alias("end_ts"),
        parse_finite_double(field(parts, 6)).alias("end_lat"),
        parse_finite_double(field(parts, 7)).alias("end_lon"),
        F.when(F.length(status_field) >= 2, F.substring(status_field, 2, 1)).alias("end_status"),
    )
    required = ["taxi_id", "start_ts", "start_lat", "start_lon", "end_ts", "end_lat", "end_lon", "end_status"]
    valid = F.col("_n_fields") >= 9
    for name in required:
        valid = valid & F.col(name).isNotNull()
    return evaluated_once(parsed.withColumn("is_valid", F.coalesce(valid, F.lit(False))).drop("_n_fields"))


def read_segments(lines: DataFrame) -> DataFrame:
    """Typed segments from the valid lines; invalid lines are dropped, repeats kept."""
    return parse_segment_lines(lines).filter("is_valid").select(*SEGMENT_COLUMNS)


def malformed_segment_lines(lines: DataFrame) -> DataFrame:
    """The exact complement of :func:`read_segments`: rejected lines, unchanged."""
    return parse_segment_lines(lines).filter(~F.col("is_valid")).select("file_name", "line_no", "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``file_name, line_no, line``.

    Spark's file listing already skips names starting with ``_`` or ``.``.
    Text splits carry no line numbers, so ``line_no`` is a unique, increasing
    row id rather than a 1-based count; nothing downstream relies on it beyond
    identifying a line.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
