"""Batch-by-batch merges converge to the one-shot results, and repeating a batch changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cabtrail.plans import reports
from cabtrail.plans.tables import table
from cabtrail.sources.feed import FEED_COLUMNS, clean_feed
from cabtrail.sources.files import read_trips, write_trips
from cabtrail.streaming.feed_streams import replay_feed
from cabtrail.streaming.store import FleetStore
from tests.support import assert_same_rows, scale_dir


def test_daily_batches_and_repeats(spark, scratch_dir):
    folder = scale_dir("sf0.001")
    feed = table(spark, folder, "gps_segments")
    store = FleetStore(spark, os.path.join(scratch_dir, "store"), buckets=8)
    replay_feed(feed, store, batch_days=3)
    # Apply the first batch again: nothing may change.
    first_day = feed.agg(F.min(F.col("received_at").cast("date"))).first()[0]
    store.apply(feed.filter(F.col("received_at").cast("date") == F.lit(first_day)))
    segs = [tuple(r) for r in store.current_segments().collect()]
    want = [tuple(r) for r in clean_feed(feed).select(*FEED_COLUMNS).collect()]
    assert_same_rows(segs, want, "segments")
    trips = store.current_trips()
    expected = reports.summarize_trips(spark, folder)
    assert_same_rows([tuple(r) for r in trips.collect()], [tuple(r) for r in expected.select(*trips.columns).collect()], "trips")
    daily = store.current_daily()
    want_daily = reports.daily_airport_revenue(spark, folder)
    assert_same_rows([tuple(r) for r in daily.collect()], [tuple(r) for r in want_daily.collect()], "daily")


def test_rerun_after_a_stop_between_swaps(spark, scratch_dir):
    """A stop after the trips swap but before the segment labels swap; the rerun repairs it."""
    folder = scale_dir("sf0.001")
    feed = table(spark, folder, "gps_segments")
    store = FleetStore(spark, os.path.join(scratch_dir, "store"), buckets=4)
    cut = feed.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    first = feed.filter(F.col("received_at") < F.lit(cut))
    second = feed.filter(F.col("received_at") >= F.lit(cut))
    store.apply(first)

    original_swap = store.segments.swap
    calls = {"n": 0}

    def failing_swap(staging):
        calls["n"] += 1
        # The merge swap (first call) succeeds; the label swap (second) stops.
        if calls["n"] == 2:
            raise RuntimeError("stopped")
        return original_swap(staging)

    store.segments.swap = failing_swap
    try:
        store.apply(second)
    except RuntimeError:
        pass
    store.segments.swap = original_swap
    store.apply(second)
    expected = reports.summarize_trips(spark, folder)
    trips = store.current_trips()
    assert_same_rows([tuple(r) for r in trips.collect()], [tuple(r) for r in expected.select(*trips.columns).collect()], "trips")


def test_stream_restart_adds_no_repeats(spark, scratch_dir):
    from cabtrail.streaming import feed_streams

    folder = scale_dir("sf0.001")
    root = os.path.join(scratch_dir, "dedup")
    n = feed_streams.stream_segment_dedup(spark, folder, root).count()
    again = feed_streams.stream_segment_dedup(spark, folder, root)
    assert again.count() == n == again.select("segment_id").distinct().count()


def test_hourly_counts_do_not_depend_on_the_order_of_files(spark, scratch_dir):
    from cabtrail.plans.tables import table
    from cabtrail.streaming import feed_streams, transforms

    folder = scale_dir("sf0.001")
    feed = table(spark, folder, "gps_segments")
    landing = os.path.join(scratch_dir, "landing")
    feed.repartition(4, "segment_id", "received_at").write.parquet(landing)
    stream = transforms.feed_source(spark, landing, feed.schema, max_files_per_trigger=1)
    counts = transforms.hourly_segment_counts(stream)
    pieces = feed_streams._upsert_log(spark, counts, os.path.join(scratch_dir, "pieces"), ["hour_start"])
    root = os.path.join(scratch_dir, "whole")
    whole = feed_streams.stream_hourly_segment_counts(spark, folder, root)
    expected = [tuple(r) for r in whole.collect()]
    assert spark.read.parquet(os.path.join(root, "final")).groupBy("hour_start").count().filter("count > 1").isEmpty()
    assert_same_rows([tuple(r) for r in pieces.collect()], expected, "hours")
    again = feed_streams.stream_hourly_segment_counts(spark, folder, root)
    assert_same_rows([tuple(r) for r in again.collect()], expected, "hours after a restart")


RIDE_SCHEMA = (
    "segment_id long, taxi_id int, start_ts timestamp_ntz, start_lat double, start_lon double, start_status string, "
    "end_ts timestamp_ntz, end_lat double, end_lon double, end_status string, received_at timestamp_ntz"
)


def _ride_over_midnight(spark):
    """A ride in three segments over midnight, made up for the test: its outer segments and the middle one."""
    times = [dt.datetime(2010, 3, 1, 23, 50) + dt.timedelta(minutes=8 * k) for k in range(4)]
    lats = [37.60, 37.61, 37.62, 37.63]
    rows = [
        (k, 7, times[k], lats[k], -122.379, "M", times[k + 1], lats[k + 1], -122.379, "M", times[k + 1]) for k in range(3)
    ]
    return spark.createDataFrame([rows[0], rows[2]], RIDE_SCHEMA), spark.createDataFrame([rows[1]], RIDE_SCHEMA)


def test_late_segment_that_joins_two_trips_leaves_one(spark, scratch_dir):
    outer, middle = _ride_over_midnight(spark)
    store = FleetStore(spark, os.path.join(scratch_dir, "store"), buckets=2)
    store.apply(outer)
    assert store.current_trips().count() == 2
    # The trip that began after midnight ceases to exist, and its day has no trips left.
    store.apply(middle)
    whole = FleetStore(spark, os.path.join(scratch_dir, "whole"), buckets=2)
    whole.apply(outer.unionByName(middle))
    assert store.current_trips().count() == whole.current_trips().count() == 1
    assert_same_rows([tuple(r) for r in store.current_daily().collect()], [tuple(r) for r in whole.current_daily().collect()])


@pytest.mark.parametrize("table_name, step", [("segments", "append"), ("trips", "swap"), ("daily", "replace"), ("pending", "marks")])
def test_rerun_after_a_stop_at_any_table(spark, scratch_dir, monkeypatch, table_name, step):
    outer, middle = _ride_over_midnight(spark)
    store = FleetStore(spark, os.path.join(scratch_dir, "store"), buckets=2)
    store.apply(outer)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(getattr(store, table_name), step, stop)
        store.apply(middle)
    store.apply(middle)
    whole = FleetStore(spark, os.path.join(scratch_dir, "whole"), buckets=2)
    whole.apply(outer.unionByName(middle))
    for view in ("current_segments", "current_trips", "current_daily"):
        assert_same_rows([tuple(r) for r in getattr(store, view)().collect()], [tuple(r) for r in getattr(whole, view)().collect()], view)


def test_earlier_delivery_replaces_the_stored_one(spark, scratch_dir):
    outer, middle = _ride_over_midnight(spark)
    ride = outer.unionByName(middle)
    # The batch that comes first has the later delivery, made up for the test with another place.
    later = ride.withColumns({"received_at": F.col("received_at") + F.expr("INTERVAL 1 DAY"), "end_lat": F.col("end_lat") + 1})
    store = FleetStore(spark, os.path.join(scratch_dir, "store"), buckets=2)
    store.apply(later)
    store.apply(ride)
    store.apply(later)
    assert_same_rows([tuple(r) for r in store.current_segments().collect()], [tuple(r) for r in ride.select(*FEED_COLUMNS).collect()])
    assert store.current_trips().count() == 1


def test_batches_leave_stored_segments_alone(spark, scratch_dir):
    outer, middle = _ride_over_midnight(spark)
    root = os.path.join(scratch_dir, "store")
    store = FleetStore(spark, root, buckets=2)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(f"{root}/segments") for f in names if f.endswith(".parquet")}
    store.apply(outer)
    before = files()
    store.apply(middle)
    assert before < files()


def test_stopped_swap_is_finished_by_the_next_run(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    outer, middle = _ride_over_midnight(spark)
    store = FleetStore(spark, root, buckets=2)
    store.apply(outer.unionByName(middle))
    want = [tuple(r) for r in store.current_trips().collect()]
    staged = store.trips.stage(store.trips.read())
    open(os.path.join(staged, "_SWAPPING"), "w").close()
    # The stop comes after the old partition went and before the new one is in place.
    lost = next(os.path.join(d, f) for d, _, files in os.walk(f"{root}/trips") for f in files if f.endswith(".parquet"))
    os.truncate(lost, 0)
    files = sorted((d, f) for d, _, names in os.walk(root) for f in names)
    again = FleetStore(spark, root, buckets=2)
    again.current_daily().collect()
    # Whoever only reads changes nothing; the next batch mends the table first.
    assert sorted((d, f) for d, _, names in os.walk(root) for f in names) == files
    again.apply(outer)
    assert_same_rows([tuple(r) for r in again.current_trips().collect()], want)


def test_stored_trips_below_hidden_folders_are_read(spark, scratch_dir):
    trips = reports.summarize_trips(spark, scale_dir("sf0.001")).filter("is_full").limit(20)
    path = os.path.join(scratch_dir, "_jobs", ".staging", "trips")
    write_trips(trips, path)
    assert read_trips(spark, path).count() == 20
