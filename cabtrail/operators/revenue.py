"""Airport trips, fares and revenue reports.

Airport trips are occupied, pass near the airport and are not GPS errors.  The
total counts all of them; the dated series keeps only trips that moved, so a
round trip earns its flag-fall in the total and is missing from the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.constants import BASE_FARE, FARE_PER_KM
from cabtrail.functions.fares import fare
from cabtrail.functions.times import service_date

DISTANCE_BASES = ("displacement", "path")


def _distance_col(distance: str) -> str:
    if distance not in DISTANCE_BASES:
        raise ValueError(f"distance must be one of {DISTANCE_BASES}, not {distance!r}")
    return "distance_km" if distance == "displacement" else "path_km"


def occupied_trips(trips: DataFrame) -> DataFrame:
    """Trips that carried a passenger."""
    return trips.filter(F.col("is_full"))


def airport_trip_filter() -> F.Column:
    """Occupied, near the airport and not a GPS error."""
    return F.col("is_full") & F.col("near_airport") & ~F.col("too_fast")


def with_fare(
    trips: DataFrame, *, distance: str = "displacement", base: float = BASE_FARE, per_km: float = FARE_PER_KM
) -> DataFrame:
    """Adds ``fare`` on straight-line displacement or, with ``distance="path"``, on path length."""
    return trips.withColumn("fare", fare(_distance_col(distance), base, per_km))


def with_service_date(trips: DataFrame) -> DataFrame:
    """Adds ``service_date``: the calendar date the trip starts (midnight crossers keep their start day)."""
    return trips.withColumn("service_date", service_date("start_ts"))


def airport_trips(trips: DataFrame, **fare_options) -> DataFrame:
    """Airport trips with their fares; round trips stay, at the flag-fall."""
    return with_fare(trips.filter(airport_trip_filter()), **fare_options)


def moving_airport_trips(trips: DataFrame, *, distance: str = "displacement", **fare_options) -> DataFrame:
    """Airport trips that moved, with fare and ``service_date`` (the start's calendar date)."""
    moved = F.col(_distance_col(distance)) > 0
    return airport_trips(trips, distance=distance, **fare_options).filter(moved).transform(with_service_date)


def total_revenue(fares: DataFrame) -> DataFrame:
    """One row: the sum of fares and the number of trips, ``(0.0, 0)`` when empty."""
    return fares.agg(
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("total_revenue"),
        F.count("*").alias("trip_count"),
    )


def fares_by_date(moving: DataFrame) -> DataFrame:
    """One ``(service_date, fare)`` row per trip; no sum is taken."""
    return moving.select("service_date", "fare")


def daily_revenue(moving: DataFrame) -> DataFrame:
    """Revenue and trip count per service day with at least one trip."""
    return moving.groupBy("service_date").agg(
        F.sum("fare").alias("revenue"), F.count("*").alias("trip_count")
    )


def revenue_by_taxi_day(moving: DataFrame) -> DataFrame:
    """Revenue and trip count per cab and service day."""
    return moving.groupBy("taxi_id", "service_date").agg(
        F.sum("fare").alias("revenue"), F.count("*").alias("trip_count")
    )


def top_taxis_by_revenue(fares: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cabs earning most, ranked by revenue then id.

    Per-cab totals come from a partial aggregate; the ranking is a global
    top-n, which Spark plans as a per-partition limit and one small merge.
    """
    per_taxi = fares.groupBy("taxi_id").agg(F.sum("fare").alias("revenue"), F.count("*").alias("trip_count"))
    top = per_taxi.orderBy(F.col("revenue").desc(), F.col("taxi_id").asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col("taxi_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "taxi_id", "revenue", "trip_count")


def revenue_rollup(moving: DataFrame) -> DataFrame:
    """Revenue by day and pickup hour, with day subtotals and a grand total.

    NULL in a key means "all".  Grouped rows come from ``rollup``; the grand
    total comes from a global aggregate, which yields its one row even over no
    trips (``rollup`` over an empty input yields none).
    """
    hours = moving.withColumn("pickup_hour", F.hour("start_ts").cast("int"))
    measures = [F.coalesce(F.sum("fare"), F.lit(0.0)).alias("revenue"), F.count("*").alias("trip_count")]
    grouped = (
        hours.rollup("service_date", "pickup_hour")
        .agg(*measures, F.grouping_id().alias("_level"))
        .filter(F.col("_level") < 3)
        .select("service_date", "pickup_hour", "revenue", "trip_count")
    )
    grand = hours.agg(*measures).select(
        F.lit(None).cast("date").alias("service_date"), F.lit(None).cast("int").alias("pickup_hour"), "revenue", "trip_count"
    )
    return grouped.unionByName(grand)


def rolling_revenue(daily: DataFrame, days: int = 7) -> DataFrame:
    """Sums over the calendar window ending at each day present (``days`` days long).

    A range frame over the day number: absent days add nothing.  The daily
    table has one row per day, so the single-partition window is bounded by
    the calendar, not by the data.
    """
    day_no = F.datediff(F.col("service_date"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy("_day").rangeBetween(-(days - 1), 0)
    return (
        daily.withColumn("_day", day_no)
        .select(
            "service_date",
            F.sum("revenue").over(w).alias("revenue_7d"),
            F.sum("trip_count").over(w).alias("trips_7d"),
        )
    )


def revenue_reconciliation(total: DataFrame, daily: DataFrame, fares: DataFrame, base: float = BASE_FARE) -> DataFrame:
    """Checks that the total and the daily series differ exactly by the round trips' flag-falls.

    ``total`` and ``daily`` are computed independently; their figures meet in
    one union and one global aggregate, never a join.
    """
    parts = (
        total.select(F.col("total_revenue").alias("_t"), F.lit(None).cast("double").alias("_d"), F.lit(None).cast("bigint").alias("_z"))
        .unionByName(daily.select(F.lit(None).cast("double").alias("_t"), F.col("revenue").alias("_d"), F.lit(None).cast("bigint").alias("_z")))
        .unionByName(
            fares.select(
                F.lit(None).cast("double").alias("_t"),
                F.lit(None).cast("double").alias("_d"),
                F.when(F.col("distance_km") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("_z"),
            )
        )
    )
    summed = parts.agg(
        F.coalesce(F.sum("_t"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("_d"), F.lit(0.0)).alias("daily_sum"),
        F.coalesce(F.sum("_z"), F.lit(0)).cast("bigint").alias("zero_distance_trips"),
    )
    gap = F.col("total_revenue") - F.col("daily_sum") - F.lit(base) * F.col("zero_distance_trips")
    return summed.withColumn("gap", gap).withColumn(
        "balanced", F.abs(F.col("gap")) <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.col("total_revenue"))
    )
