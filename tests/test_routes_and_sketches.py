"""Frequent routes and stored cab summaries against plain models over small made-up feeds."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from cabtrail.operators.metrics import with_segment_metrics
from cabtrail.operators.routes import frequent_routes
from cabtrail.operators.sketches import active_cabs_on, read_cab_sketches, rolling_active_cabs, store_cab_sketches
from cabtrail.operators.stitch import label_trips
from cabtrail.sources.feed import valid_segments
from tests.support import assert_same_rows
from tests.test_fleet_models import SCHEMA, made_up_feed


@pytest.mark.parametrize("seed, one_in", [(1, 1000), (2, 50)])
def test_frequent_routes_match_all_stretches(spark, seed, one_in):
    # Short steps without gaps, so that rides pass several cells and come back to some.
    feed = spark.createDataFrame(made_up_feed(seed, cabs=8, steps=60, places=4, minutes=5), SCHEMA)
    labelled = label_trips(with_segment_metrics(valid_segments(feed))).checkpoint()
    rides = defaultdict(list)
    for s in labelled.filter("is_full").orderBy("taxi_id", "trip_no", "seq").collect():
        ride = rides[s.taxi_id, s.trip_no]
        for lat, lon in [(s.start_lat, s.start_lon)] * (s.seq == 1) + [(s.end_lat, s.end_lon)]:
            cell = f"{math.floor(lat * 100.0)}:{math.floor(lon * 100.0)}"
            if not ride or ride[-1] != cell:
                ride.append(cell)
    takers = defaultdict(set)
    for trip, way in rides.items():
        for start in range(len(way)):
            for stop in range(start + 2, len(way) + 1):
                takers[tuple(way[start:stop])].add(trip)
    expected = [(">".join(r), len(r), len(t)) for r, t in takers.items() if len(t) >= 2 and len(t) * one_in >= len(rides)]
    assert max(cells for _, cells, _ in expected) >= 3
    assert_same_rows([tuple(r) for r in frequent_routes(labelled, one_in=one_in).collect()], expected)


def test_no_rides_give_no_routes(spark):
    empty = with_segment_metrics(valid_segments(spark.createDataFrame([], SCHEMA)))
    assert frequent_routes(label_trips(empty)).collect() == []


def _active(spark, cabs_by_day):
    rows = [(day, cab) for day, cabs in cabs_by_day.items() for cab in cabs]
    return spark.createDataFrame(rows, "service_date date, taxi_id int")


def test_stored_summaries_answer_any_days(spark, scratch_dir):
    first = dt.date(2010, 3, 1)
    # A gap of twelve days without any segment.
    active = {first + dt.timedelta(days=d): set(range(d * 300, d * 300 + 2000)) for d in [*range(8), *range(20, 40)]}
    path = os.path.join(scratch_dir, "sketches")
    sketches = store_cab_sketches(_active(spark, active), path)
    union = lambda days: len(set().union(*(active.get(d, set()) for d in days)))
    rows = rolling_active_cabs(sketches).collect()
    assert {r.service_date for r in rows} == set(active)
    for r in rows:
        for found, span in ((r.cabs_7d, 7), (r.cabs_28d, 28)):
            assert found == pytest.approx(union(r.service_date - dt.timedelta(days=k) for k in range(span)), rel=0.05)
    odd_days = [first, first + dt.timedelta(days=10), first + dt.timedelta(days=33)]
    assert active_cabs_on(sketches, odd_days) == pytest.approx(union(odd_days), rel=0.05)
    assert active_cabs_on(sketches, []) == active_cabs_on(sketches, [odd_days[1]]) == 0

    # One day again: its summary is replaced, the others stay.
    before = {r.service_date: bytes(r.cabs) for r in sketches.collect()}
    store_cab_sketches(_active(spark, {first: {0, 5}}), path)
    after = {r.service_date: bytes(r.cabs) for r in read_cab_sketches(spark, path).collect()}
    assert active_cabs_on(read_cab_sketches(spark, path), [first]) == 2
    assert {d: s for d, s in after.items() if d != first} == {d: s for d, s in before.items() if d != first}
