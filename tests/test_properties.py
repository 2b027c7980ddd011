"""Properties of the trip and revenue plans on the sf0.01 feed, and checks on their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cabtrail.operators.stitch import label_trips
from cabtrail.operators.summarize import summarize_trips
from cabtrail.plans import pipelines as P
from cabtrail.plans import reports
from cabtrail.plans.tables import table
from cabtrail.sources.feed import valid_segments
from cabtrail.operators.metrics import with_segment_metrics
from tests.support import scale_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def segments(spark):
    return P.metric_segments(spark, scale_dir(FOLDER)).cache()


def test_labels_ignore_input_order_and_partitioning(spark):
    feed = table(spark, scale_dir(FOLDER), "gps_segments")
    shuffled = feed.orderBy(F.rand(11)).repartition(13)
    a = label_trips(with_segment_metrics(valid_segments(feed))).select("segment_id", "trip_no", "seq")
    b = label_trips(with_segment_metrics(valid_segments(shuffled))).select("segment_id", "trip_no", "seq")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_every_segment_in_one_trip_and_numbers_dense(segments):
    labelled = label_trips(segments)
    assert labelled.count() == segments.count()
    assert labelled.select("segment_id").distinct().count() == segments.count()
    per_cab = labelled.groupBy("taxi_id").agg(F.max("trip_no").alias("m"), F.countDistinct("trip_no").alias("n"))
    assert per_cab.filter(F.col("m") != F.col("n")).count() == 0
    per_trip = labelled.groupBy("taxi_id", "trip_no").agg(F.max("seq").alias("m"), F.count("*").alias("n"))
    assert per_trip.filter(F.col("m") != F.col("n")).count() == 0


def test_summaries_conserve_duration_and_path(segments):
    trips = summarize_trips(label_trips(segments))
    seg = segments.agg(F.count("*"), F.sum("duration_h"), F.sum("distance_km")).first()
    trip = trips.agg(F.sum("segment_count"), F.sum("duration_h"), F.sum("path_km")).first()
    assert trip[0] == seg[0]
    assert trip[1] == pytest.approx(seg[1], rel=1e-9)
    assert trip[2] == pytest.approx(seg[2], rel=1e-9)


def test_total_and_daily_revenue_reconcile(spark):
    row = reports.revenue_reconciliation(spark, scale_dir(FOLDER)).first()
    assert row["balanced"]


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_order_trips_plan(spark):
    # Cached fixtures would be substituted into the plan; start from a clean cache.
    spark.catalog.clearCache()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _physical(reports.summarize_trips(spark, scale_dir(FOLDER)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Dedup by segment id, then one exchange by cab; the trip aggregate reuses it.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan
    # The unused start status is pruned from the scan.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("start_status" not in line for line in scan)


def test_rollup_grand_total_over_no_trips(spark):
    from cabtrail.operators.revenue import revenue_rollup

    empty = spark.createDataFrame([], "service_date date, start_ts timestamp_ntz, fare double")
    rows = revenue_rollup(empty).collect()
    assert [tuple(r) for r in rows] == [(None, None, 0.0, 0)]


def test_sites_near_long_and_short_segments(spark):
    from cabtrail.operators.spatial import segments_near_sites

    # Made-up sites and segments: one ordinary segment, one GPS jump to a 0,0 fix.
    sites = spark.createDataFrame(
        [(1, 37.62, -122.38, 0.01), (2, 37.0, -61.0, 0.01), (3, 10.0, 10.0, 0.01), (4, 18.81, -61.19, 0.01)],
        "poi_id bigint, lat double, lon double, radius_deg double",
    )
    segs = spark.createDataFrame(
        [(1, 37.615, -122.385, 37.625, -122.375), (2, 37.62, -122.38, 0.0, 0.0)],
        "segment_id bigint, start_lat double, start_lon double, end_lat double, end_lon double",
    )
    got = {(r["segment_id"], r["poi_id"]) for r in segments_near_sites(segs, sites).collect()}
    # The jump starts at site 1 and passes site 4 halfway; sites 2 and 3 are far off it.
    assert (1, 1) in got and (2, 1) in got and (2, 4) in got
    assert (2, 2) not in got and (2, 3) not in got and (1, 2) not in got
