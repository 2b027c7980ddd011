"""Loading the fleet tables from a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = ("gps_segments", "segment_lines", "endpoint_lines", "trip_lines", "poi_sites")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder; Parquet scans prune columns and push filters down."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
