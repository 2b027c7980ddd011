"""Stored trips: the ten-field comma-separated layout written by trip reconstruction.

``taxi_id,duration_h,start_lat,start_lon,end_lat,end_lon,is_full,too_fast,near_airport,start``
with doubles as the JVM prints them (E-notation allowed), flags ``true``/``false``
and the start time as ``yyyy-MM-dd HH:mm:ss``.  The distance is not stored; it
is recomputed from the endpoints on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.geo import segment_distance_km
from cabtrail.functions.parsing import (
    evaluated_once,
    field,
    hidden_path,
    parse_finite_double,
    parse_flag,
    parse_int,
    parse_wall_clock,
)

TRIP_LINE_COLUMNS = [
    "file_name",
    "line_no",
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
    "distance_km",
]


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Adds typed trip fields, ``is_valid`` and ``is_hidden`` to a lines table."""
    # Only ten fields are read; the eleventh element holds the rest of the line, so long junk lines are not cut into thousands of pieces.
    parts = F.split(F.col("line"), ",", 11)
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        F.size(parts).alias("_n_fields"),
        parse_int(field(parts, 0), trim=False).alias("taxi_id"),
        parse_finite_double(field(parts, 1)).alias("duration_h"),
        parse_finite_double(field(parts, 2)).alias("start_lat"),
        parse_finite_double(field(parts, 3)).alias("start_lon"),
        parse_finite_double(field(parts, 4)).alias("end_lat"),
        parse_finite_double(field(parts, 5)).alias("end_lon"),
        parse_flag(field(parts, 6)).alias("is_full"),
        parse_flag(field(parts, 7)).alias("too_fast"),
        parse_flag(field(parts, 8)).alias("near_airport"),
        parse_wall_clock(field(parts, 9)).alias("start_ts"),
    )
    valid = F.col("_n_fields") >= 10
    for name in ["taxi_id", "duration_h", "start_lat", "start_lon", "end_lat", "end_lon", "start_ts"]:
        valid = valid & F.col(name).isNotNull()
    return evaluated_once(
        parsed.withColumn("is_valid", F.coalesce(valid, F.lit(False)))
        .withColumn("is_hidden", hidden_path("file_name"))
        .withColumn("distance_km", segment_distance_km())
        .drop("_n_fields")
    )


def read_stored_trips(lines: DataFrame, listed_files: bool = False) -> DataFrame:
    """Valid trips of visible files; hidden or temporary files and bad lines are skipped.

    Lines read from real files (``listed_files``) are all of visible files:
    Spark's listing has left out the hidden ones below the input folder, and
    the folder itself may lie below one whose name starts with ``_`` or ``.``.
    """
    visible = F.lit(True) if listed_files else ~F.col("is_hidden")
    return parse_trip_lines(lines).filter(F.col("is_valid") & visible).select(*TRIP_LINE_COLUMNS)
