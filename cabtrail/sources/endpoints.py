"""Raw trip endpoint files: space-separated lines of a ready-made trip.

Fields 2, 3, 5 and 6 (from 0) are start latitude, start longitude, end
latitude and end longitude; the others are never read.  Unlike segment logs,
a bad line is a hard error: the whole job fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.parsing import field, parse_any_double

ENDPOINT_COLUMNS = ["file_name", "line_no", "start_lat", "start_lon", "end_lat", "end_lon"]


def read_trip_endpoints(lines: DataFrame) -> DataFrame:
    """Typed endpoints of every line; raises when any line lacks a number.

    The check is a filter whose condition raises, so it runs whatever the
    consumer prunes: even a bare ``count()`` evaluates it on every line.
    """
    # Only fields up to 6 are read; the eighth element holds the rest of the line, so long junk lines are not cut into thousands of pieces.
    parts = F.split(F.col("line"), " ", 8)
    parsed = lines.select(
        "file_name",
        "line_no",
        parse_any_double(field(parts, 2)).alias("start_lat"),
        parse_any_double(field(parts, 3)).alias("start_lon"),
        parse_any_double(field(parts, 5)).alias("end_lat"),
        parse_any_double(field(parts, 6)).alias("end_lon"),
    )
    ok = (
        F.col("start_lat").isNotNull()
        & F.col("start_lon").isNotNull()
        & F.col("end_lat").isNotNull()
        & F.col("end_lon").isNotNull()
    )
    message = F.concat(
        F.lit("unparsable trip endpoint line "),
        F.coalesce(F.col("file_name"), F.lit("?")),
        F.lit(":"),
        F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
    )
    return parsed.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(message))).select(*ENDPOINT_COLUMNS)
