"""Time slicing of hot cabs never changes a result.

Slices of about 150 rows force every cab of the sf0.01 feed through the
cross-slice carry logic; results must equal the unsliced plans exactly.
"""

from __future__ import annotations

import pytest

from cabtrail.operators import activity
from cabtrail.operators.chunking import plan_slices
from cabtrail.operators.stitch import label_trips
from cabtrail.plans import pipelines as P
from cabtrail.plans.tables import table
from cabtrail.sources.feed import valid_segments
from tests.support import assert_same_rows, scale_dir


@pytest.fixture(scope="module")
def feed(spark):
    return table(spark, scale_dir("sf0.01"), "gps_segments")


@pytest.fixture(scope="module")
def small_slices(feed):
    slices = plan_slices(feed, rows_per_chunk=150)
    assert slices.hot_keys > 0 and slices.chunks > 20
    return slices


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_stitch_labels_unchanged(spark, small_slices):
    segs = P.metric_segments(spark, scale_dir("sf0.01"))
    cols = ["segment_id", "taxi_id", "trip_no", "seq"]
    assert_same_rows(_rows(label_trips(segs, small_slices), cols), _rows(label_trips(segs, None), cols), "labels")


def test_stitch_without_broadcast_unchanged(spark, feed):
    slices = plan_slices(feed, rows_per_chunk=150, broadcast_rows=0)
    segs = P.metric_segments(spark, scale_dir("sf0.01"))
    cols = ["segment_id", "trip_no", "seq"]
    assert_same_rows(_rows(label_trips(segs, slices), cols), _rows(label_trips(segs, None), cols), "labels")


def test_shifts_unchanged(spark, small_slices):
    segs = P.metric_segments(spark, scale_dir("sf0.01"))
    cols = ["taxi_id", "shift_no", "shift_start", "shift_end", "segment_count", "driven_km"]
    assert_same_rows(
        _rows(activity.taxi_shifts(segs, small_slices), cols), _rows(activity.taxi_shifts(segs, None), cols), "shifts"
    )


def test_neighbour_reports_unchanged(spark, feed, small_slices):
    segs = valid_segments(feed)
    for fn in (activity.chain_gaps, activity.overlapping_segments):
        a = fn(segs, small_slices)
        b = fn(segs, None)
        assert_same_rows(_rows(a, a.columns), _rows(b, b.columns), fn.__name__)


def test_idle_time_unchanged(spark):
    occupied = P.feed_occupied_trips(spark, scale_dir("sf0.01"))
    slices = plan_slices(occupied, rows_per_chunk=40)
    assert slices.hot_keys > 0
    a = activity.idle_time_between_trips(occupied, slices)
    b = activity.idle_time_between_trips(occupied, None)
    assert_same_rows(_rows(a, a.columns), _rows(b, b.columns), "idle")


def test_slices_hold_about_rows_per_chunk(spark, feed, small_slices):
    from pyspark.sql import functions as F

    from cabtrail.operators.chunking import with_chunk

    sizes = with_chunk(feed.filter(F.col("start_ts").isNotNull()), small_slices).groupBy("taxi_id", "chunk").count()
    per_minute = (
        feed.filter(F.col("start_ts").isNotNull())
        .groupBy("taxi_id", F.date_trunc("minute", F.col("start_ts").cast("timestamp")).alias("m"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert sizes.agg(F.max("count")).first()[0] <= 150 + per_minute
    hot = sizes.filter(F.col("chunk") > 0).select("taxi_id").distinct().count()
    assert hot == small_slices.hot_keys


def test_a_busy_cab_is_sliced_without_being_asked(spark):
    from pyspark.sql import functions as F

    from cabtrail.operators.chunking import with_chunk

    # Six segments a second: more than one task should hold of a single cab.
    start = F.timestamp_seconds(F.lit(1_267_400_000) + F.floor(F.col("id") / 6)).cast("timestamp_ntz")
    busy = spark.range(600_000).select(F.lit(0).alias("taxi_id"), start.alias("start_ts"))
    sizes = with_chunk(busy, plan_slices(busy)).groupBy("taxi_id", "chunk").count()
    assert sizes.agg(F.max("count")).first()[0] <= 250_000
