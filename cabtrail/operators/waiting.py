"""Waiting times at a site between a drop-off and the next pick-up there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.constants import AIRPORT_LAT, AIRPORT_LON, AIRPORT_RADIUS_DEG
from cabtrail.functions.geo import within_radius
from cabtrail.functions.times import seconds_between
from cabtrail.operators.chunking import DEFAULT_ROWS_PER_CHUNK, plan_slices, sliced, with_neighbor, with_running_count
from cabtrail.session import checkpoint_root


def site_queue_times(
    labelled: DataFrame,
    lat: float = AIRPORT_LAT,
    lon: float = AIRPORT_LON,
    radius_deg: float = AIRPORT_RADIUS_DEG,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Per occupied trip that ends at the site, how long the cab waited there for its next passenger.

    ``labelled`` are segments with ``trip_no`` and ``seq``.  Between two
    passengers a cab has empty trips.  One that leaves the site breaks the
    wait, so two passengers belong together if the running number of such
    trips is the same at both.  Without a wait both columns are NULL.
    """
    checkpoint_root(labelled.sparkSession)
    at_start = within_radius("start_lat", "start_lon", lat, lon, radius_deg)
    at_end = within_radius("end_lat", "end_lon", lat, lon, radius_deg)
    trips = labelled.groupBy("taxi_id", "trip_no").agg(
        F.bool_or("is_full").alias("is_full"),
        F.min_by("start_ts", "seq").alias("start_ts"),
        F.max_by("end_ts", "seq").alias("end_ts"),
        F.min_by(at_start, "seq").alias("_starts_here"),
        F.max_by(at_end, "seq").alias("_ends_here"),
        F.bool_and(at_start & at_end).alias("_stays"),
    )
    trips = trips.withColumn("_leaves", ~F.col("is_full") & ~F.col("_stays")).checkpoint()
    order = ["start_ts", "trip_no"]
    slices = plan_slices(trips, rows_per_chunk=rows_per_chunk)
    counted = with_running_count(sliced(trips, slices), slices, "_leaves", "_left", order=order).filter("is_full")
    ahead = with_neighbor(counted, slices, ["start_ts", "_starts_here", "_left"], order=order, direction="next")
    waited = F.col("next__starts_here") & (F.col("next__left") == F.col("_left"))
    pickup = F.when(waited, F.col("next_start_ts"))
    return ahead.filter("_ends_here").select(
        "taxi_id", "trip_no", F.col("end_ts").alias("dropoff_ts"), pickup.alias("pickup_ts"), seconds_between(F.col("end_ts"), pickup).alias("wait_s")
    )
