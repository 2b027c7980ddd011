"""Reports over the segment feed, each a function of ``(spark, folder)``.

``folder`` holds the fleet tables as ``<name>.parquet``.  Every function
returns a lazy DataFrame with a fixed column list; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.operators import activity, approx, distribution, models, nearby, restatement, revenue, routes, spatial, vehicles, waiting
from cabtrail.operators.chunking import plan_slices
from cabtrail.operators.metrics import near_airport_geometry, segment_metrics as _segment_metrics
from cabtrail.operators.stitch import label_trips, stitch_trips as _stitch
from cabtrail.operators.summarize import TRIP_COLUMNS, summarize_trips as _summarize
from cabtrail.plans import pipelines as P
from cabtrail.plans.tables import table
from cabtrail.session import checkpoint_root
from cabtrail.sources.feed import valid_segments


def segment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-segment distance, signed duration, speed, occupancy, GPS-error flag and airport proximity."""
    return _segment_metrics(P.metric_segments(spark, folder))


def near_airport_segment_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Airport proximity per segment under the line and the segment reading."""
    return near_airport_geometry(valid_segments(table(spark, folder, "gps_segments")))


def stitch_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip number and position of every segment, following each cab in time order."""
    slices = P.feed_slices(spark, folder)
    return _stitch(P.metric_segments(spark, folder), slices)


def summarize_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One row per time-ordered trip, occupied and empty, with merged measures and flags."""
    return P.time_trips(spark, folder)


def occupied_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that carried a passenger."""
    return P.feed_occupied_trips(spark, folder).select([c for c in TRIP_COLUMNS if c != "is_full"])


def airport_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Airport trips (occupied, near, not too fast) with their fares."""
    return P.feed_airport_trips(spark, folder).select("taxi_id", "trip_no", "start_ts", "distance_km", "fare")


def moving_airport_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Airport trips that moved, with service date and fare."""
    return P.feed_moving_airport_trips(spark, folder).select(
        "taxi_id", "trip_no", "service_date", "distance_km", "fare"
    )


def total_airport_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Total fare revenue and number of airport trips."""
    return revenue.total_revenue(P.feed_airport_trips(spark, folder))


def daily_airport_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and trips per service day of moving airport trips."""
    return revenue.daily_revenue(P.feed_moving_airport_trips(spark, folder))


def airport_revenue_any_segment_path(spark: SparkSession, folder: str) -> DataFrame:
    """Total airport revenue with any-fast trips, true segment proximity and fares on path length."""
    trips = P.time_trips(spark, folder, geometry="segment", too_fast_rule="any")
    return revenue.total_revenue(revenue.airport_trips(trips, distance="path"))


def segment_distance_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Segments per distance rounded to metres."""
    return distribution.distance_distribution(
        P.metric_segments(spark, folder), decimals=3, count_name="segment_count"
    )


def trip_distance_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied trips per straight-line distance rounded to 0.1 km."""
    return distribution.distance_distribution(P.feed_occupied_trips(spark, folder), decimals=1)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Total against daily airport revenue, up to the round trips the series leaves out."""
    trips = P.time_trips(spark, folder)
    fares = revenue.airport_trips(trips)
    total = revenue.total_revenue(fares)
    daily = revenue.daily_revenue(revenue.moving_airport_trips(trips))
    return revenue.revenue_reconciliation(total, daily, fares)


def taxi_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily activity per cab."""
    return activity.taxi_daily_activity(P.metric_segments(spark, folder))


def hourly_fleet_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet load per clock hour."""
    return activity.hourly_fleet_occupancy(P.metric_segments(spark, folder))


def trip_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied trip durations in five-minute bins."""
    return distribution.duration_histogram(P.feed_occupied_trips(spark, folder))


def top_taxis_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cabs earning most from airport trips."""
    return revenue.top_taxis_by_revenue(P.feed_airport_trips(spark, folder))


def longest_trips(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` longest occupied trips by straight-line distance."""
    from pyspark.sql import Window

    top = (
        P.feed_occupied_trips(spark, folder)
        .orderBy(F.col("distance_km").desc(), "taxi_id", "trip_no")
        .limit(n)
    )
    w = Window.orderBy(F.col("distance_km").desc(), "taxi_id", "trip_no")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "taxi_id",
        "trip_no",
        "start_ts",
        "distance_km",
        "path_km",
        "duration_h",
    )


def pickup_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied trips and fares by pickup cell of a 0.01-degree grid."""
    return spatial.pickup_grid_counts(P.feed_occupied_trips(spark, folder))


def origin_destination_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied trips between pickup and drop-off cells."""
    return spatial.origin_destination_matrix(P.feed_occupied_trips(spark, folder))


def poi_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied trips and cabs passing within each point of interest's radius."""
    labelled = P.labelled_segments(spark, folder).filter("is_full")
    return spatial.poi_trip_counts(labelled, table(spark, folder, "poi_sites"))


def airport_pickups_and_dropoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, occupied trips starting and ending at the airport."""
    return spatial.airport_pickups_and_dropoffs(P.feed_occupied_trips(spark, folder))


def idle_time_between_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per cab, waiting time between one drop-off and the next pick-up."""
    occupied = P.feed_occupied_trips(spark, folder)
    return activity.idle_time_between_trips(occupied, plan_slices(occupied))


def taxi_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Cab shifts separated by more than thirty minutes without a segment."""
    return activity.taxi_shifts(P.metric_segments(spark, folder), P.feed_slices(spark, folder))


def gps_glitch_rate_by_taxi(spark: SparkSession, folder: str) -> DataFrame:
    """Per cab, counts of implausible segments."""
    return activity.gps_glitch_rate_by_taxi(P.metric_segments(spark, folder))


def chain_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Breaks in each cab's chain of segments."""
    return activity.chain_gaps(valid_segments(table(spark, folder, "gps_segments")), P.feed_slices(spark, folder))


def overlapping_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments that start before the cab's previous segment ended."""
    return activity.overlapping_segments(
        valid_segments(table(spark, folder, "gps_segments")), P.feed_slices(spark, folder)
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, late deliveries, re-deliveries and the worst lateness."""
    return activity.late_arrival_report(table(spark, folder, "gps_segments"))


def midnight_crossing_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, occupied trips ending on a later date."""
    return activity.midnight_crossing_trips(P.feed_occupied_trips(spark, folder))


def rolling_seven_day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day rolling airport revenue and trips."""
    return revenue.rolling_revenue(daily_airport_revenue(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Moving airport revenue by day and pickup hour, with subtotals and a grand total."""
    return revenue.revenue_rollup(P.feed_moving_airport_trips(spark, folder))


def average_speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Average occupied driving speed per hour of day."""
    return activity.average_speed_by_hour(P.metric_segments(spark, folder))


def taxi_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each cab's on-duty time with a passenger."""
    return activity.taxi_utilization(P.metric_segments(spark, folder))


def revenue_by_taxi_day(spark: SparkSession, folder: str) -> DataFrame:
    """Airport fare revenue per cab and service day."""
    return revenue.revenue_by_taxi_day(P.feed_moving_airport_trips(spark, folder))


def approx_trip_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of occupied trip distance."""
    return approx.approx_quantiles(P.feed_occupied_trips(spark, folder))


def approx_distinct_taxis_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active cabs per day."""
    return approx.approx_distinct_per_day(valid_segments(table(spark, folder, "gps_segments")))


def approx_top_pickup_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty busiest pickup cells."""
    return approx.top_pickup_cells(P.feed_occupied_trips(spark, folder))


def trip_duration_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of trip duration on trip distance."""
    return models.trip_duration_regression(P.feed_occupied_trips(spark, folder))


def pickup_hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means hotspots of occupied trip pickups."""
    # The fit reads the points many times; stitching them once is enough.
    checkpoint_root(spark)
    return models.pickup_hotspots(P.feed_occupied_trips(spark, folder).select("start_lat", "start_lon").checkpoint())


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's daily airport revenue from the observed daily series."""
    return models.weekly_forecast(daily_airport_revenue(spark, folder))


def chain_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Trip labels of every segment by exact endpoint matching, whatever the time."""
    from cabtrail.operators.chain import chain_labels

    return chain_labels(P.metric_segments(spark, folder)).select("segment_id", "taxi_id", "is_full", "trip_no", "seq")


def summarize_chained_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One row per endpoint-matching trip with merged measures and flags."""
    from cabtrail.operators.chain import chain_trips

    trips = chain_trips(P.metric_segments(spark, folder), key="segment_id")
    return trips.select(
        "taxi_id", "is_full", "trip_no", "start_ts", "start_lat", "start_lon", "end_lat", "end_lon",
        "duration_h", "path_km", "distance_km", "segment_count", "too_fast", "near_airport",
    )


def endpoint_chain_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected chains of exactly matching endpoints per cab and occupancy, ignoring time."""
    from cabtrail.operators.chain import endpoint_chain_components as components

    return components(P.metric_segments(spark, folder))


def stitcher_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per cab, where time-order stitching and endpoint matching group segments differently."""
    from cabtrail.operators.chain import chain_labels
    from cabtrail.operators.compare import stitcher_disagreement as compare

    segments = _kept_segments(spark, folder)
    time_labels = label_trips(segments, P.feed_slices(spark, folder)).select("segment_id", "taxi_id", F.col("trip_no").alias("time_trip"))
    chain = chain_labels(segments).select(
        "segment_id", (F.col("is_full").cast("bigint") * F.lit(1 << 40) + F.col("trip_no")).alias("chain_trip")
    )
    return compare(time_labels, chain)


def _kept_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Metric segments for several uses: deduplicated once and checkpointed to the shared folder."""
    checkpoint_root(spark)
    return P.metric_segments(spark, folder).checkpoint()


def vacant_cabs_near_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Per pick-up, how many other cabs stood or drove empty within two kilometres, and how near the nearest was."""
    segments = _kept_segments(spark, folder)
    trips = revenue.occupied_trips(_summarize(label_trips(segments, P.feed_slices(spark, folder)))).checkpoint()
    return nearby.vacant_cabs_near_pickups(trips, segments)


def revenue_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per service day, airport revenue as first reported at midnight against the final figure."""
    return restatement.revenue_restatement(_kept_segments(spark, folder))


def hot_cab_split(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle of every segment; the shared cab id 0 is split by following exact endpoints."""
    return vehicles.split_shared_cab(_kept_segments(spark, folder))


def airport_queue_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop-off at the airport, how long the cab waited there for its next passenger."""
    return waiting.site_queue_times(P.labelled_segments(spark, folder))


def frequent_cab_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of grid cells that at least one in a thousand passenger trips, and no fewer than two, drive through."""
    return routes.frequent_routes(P.labelled_segments(spark, folder))
