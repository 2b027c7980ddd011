"""Daily summaries of the active cabs, small enough to keep for good.

A summary is a HyperLogLog sketch: cabs seen on several days count once when
sketches are merged, so any set of days can be answered without the feed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.sources.writers import write_typed

# 2^14 registers: 16 KB a day, and a standard error of about 0.8 %.
LOG_REGISTERS = 14


def daily_cab_sketches(segments: DataFrame) -> DataFrame:
    """One row per ``service_date`` with a sketch of the cabs that have a segment then."""
    return segments.groupBy("service_date").agg(F.hll_sketch_agg("taxi_id", LOG_REGISTERS).alias("cabs"))


def store_cab_sketches(segments: DataFrame, path: str) -> DataFrame:
    """Stores the summary of each day in ``segments`` and returns all stored ones.

    Summaries of other days stay as they are, so one day can be run again alone.
    ``segments`` must hold each of its days whole.
    """
    sketches = daily_cab_sketches(segments)
    write_typed(sketches, path, partition_by=["service_date"], dynamic=True)
    return read_cab_sketches(segments.sparkSession, path)


def read_cab_sketches(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries."""
    return spark.read.schema("cabs binary, service_date date").parquet(path)


def active_cabs_on(sketches: DataFrame, days: list[date]) -> int:
    """Estimated number of cabs active on at least one of ``days``; days without a summary add nothing."""
    merged = sketches.filter(F.col("service_date").isin(days)).agg(F.hll_union_agg("cabs").alias("cabs"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("cabs"), F.lit(0))).first()[0] if days else 0


def rolling_active_cabs(sketches: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per day with a summary, the estimated cabs active in the last 7 and 28 calendar days (``cabs_7d``, ``cabs_28d``).

    Each summary is dealt to the days whose span it lies in, so the work is bounded by the calendar.
    """
    dealt = sketches.select("service_date", "cabs", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago"))
    merged = dealt.groupBy(F.date_add("service_date", F.col("ago")).alias("service_date")).agg(
        F.bool_or(F.col("ago") == 0).alias("_has_segments"),
        *[F.hll_union_agg(F.when(F.col("ago") < n, F.col("cabs"))).alias(f"cabs_{n}d") for n in spans],
    )
    return merged.filter("_has_segments").select("service_date", *[F.hll_sketch_estimate(f"cabs_{n}d").alias(f"cabs_{n}d") for n in spans])
