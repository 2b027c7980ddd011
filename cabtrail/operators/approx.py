"""Sketch-based summaries: quantiles, distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.geo import grid_cell
from cabtrail.functions.times import service_date


def approx_quantiles(
    df: DataFrame, col: str = "distance_km", quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles; each value is one of the data's, with rank error about n/accuracy.

    ``percentile_approx`` merges fixed-size sketches, so it never gathers the
    column; no row is returned for an empty input.
    """
    qs = [float(q) for q in quantiles]
    sketch = df.agg(F.percentile_approx(col, qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return (
        sketch.filter(F.col("_v").isNotNull())
        .select(F.explode(pairs).alias("_p"))
        .select(F.col("_p.q").alias("q"), F.col("_p.v").alias(col))
    )


def approx_distinct_per_day(df: DataFrame, key: str = "taxi_id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``key`` per start date."""
    return df.groupBy(service_date("start_ts").alias("service_date")).agg(
        F.approx_count_distinct(key, rsd).alias("taxis")
    )


def top_pickup_cells(occupied: DataFrame, n: int = 20, cells_per_degree: int = 100) -> DataFrame:
    """The ``n`` busiest pickup cells with their counts.

    Cells of a fixed grid are bounded by the area served, not by the data, so a
    partial aggregate gives exact counts at less cost than a sketch; the top-n
    is a per-partition limit and one small merge.
    """
    counts = occupied.groupBy(
        grid_cell("start_lat", cells_per_degree).alias("cell_lat"),
        grid_cell("start_lon", cells_per_degree).alias("cell_lon"),
    ).agg(F.count("*").alias("trip_count"))
    return counts.orderBy(F.col("trip_count").desc(), "cell_lat", "cell_lon").limit(n)
