"""Fleet queries against plain sequential models over small made-up feeds."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from cabtrail.operators.chunking import plan_slices
from cabtrail.operators.history import merged_history
from cabtrail.operators.metrics import with_segment_metrics
from cabtrail.operators.nearby import _with_crossed, vacant_cabs_near_pickups
from cabtrail.operators.repair import repair_gps_jumps
from cabtrail.operators.restatement import revenue_restatement
from cabtrail.operators.revenue import daily_revenue, moving_airport_trips, occupied_trips
from cabtrail.operators.stitch import label_trips
from cabtrail.operators.summarize import summarize_trips
from cabtrail.operators.vehicles import split_shared_cab
from cabtrail.operators.waiting import site_queue_times
from cabtrail.sources.feed import valid_segments
from tests.support import assert_same_rows

SCHEMA = (
    "segment_id long, taxi_id int, start_ts timestamp_ntz, start_lat double, start_lon double, start_status string, "
    "end_ts timestamp_ntz, end_lat double, end_lon double, end_status string, received_at timestamp_ntz"
)
DAY = dt.datetime(2010, 3, 1)
AIRPORT = (37.62131, -122.37896)


def made_up_feed(seed: int, cabs: int = 3, steps: int = 60, places: int = 5, late_h: float = 30.0, minutes: int = 90) -> list[tuple]:
    """Cabs that drive between a few places near the airport; some fixes jump, some segments are missing, late or repeated."""
    rng = random.Random(seed)
    spots = [AIRPORT] + [(round(37.6 + rng.random() / 20, 3), round(-122.4 + rng.random() / 20, 3)) for _ in range(places - 1)]
    rows, number = [], 0
    for cab in range(cabs):
        now, at, status = DAY + dt.timedelta(minutes=rng.randrange(60)), rng.choice(spots), "E"
        for _ in range(steps):
            then = now + dt.timedelta(seconds=rng.choice([0, 60, 60, 300, 60 * rng.randrange(1, minutes)]) * rng.choice([1, 1, 1, 1, -1]))
            to = rng.choice([at, rng.choice(spots), rng.choice(spots), (rng.choice([38.9, 36.1]), -122.4)])
            status = rng.choice([status, status, "E", "M", None])
            came = max(now, then) + dt.timedelta(hours=rng.choice([0, 0, rng.random() * late_h]))
            number += 1
            row = (number * 7 % 1009, cab, now, *at, "E", then, *to, status, came)
            if rng.random() < 0.9:
                rows.append(row)
            if rng.random() < 0.1:
                rows.append((*row[:-1], came + dt.timedelta(hours=5)))
            now, at = max(now, then) + dt.timedelta(seconds=rng.choice([0, 0, 0, 60])), to
    rng.shuffle(rows)
    return rows


def _feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _segments(spark, rows):
    return with_segment_metrics(valid_segments(_feed(spark, rows))).checkpoint()


def _km(lat1, lon1, lat2, lon2):
    a, b = math.radians(lat1 - lat2), math.cos(math.radians((lat1 + lat2) / 2)) * math.radians(lon1 - lon2)
    return 6371.009 * math.sqrt(a * a + b * b)


@pytest.mark.parametrize("seed, rows_per_cell", [(1, 200_000), (2, 3)])
def test_vacant_cabs_match_all_pairs(spark, seed, rows_per_cell):
    rows = made_up_feed(seed, cabs=12, steps=40, places=12, minutes=15)
    # Places where meridians meet, and where the grid changes its width.
    rows += [(2000 + i, 50 + i, DAY, lat, lon, "E", DAY + dt.timedelta(minutes=50), lat, lon, s, DAY) for i, (lat, lon, s) in enumerate(
        [(89.995, 10.0, "E"), (89.995, 170.0, "M"), (60.001, 5.0, "E"), (60.001, 5.035, "M"), (-60.001, 5.0, "M"), (-60.01, 5.03, "E"), (0.0, 0.0, "M"), (-0.001, -0.001, "E")]
    )]
    segments = _segments(spark, rows)
    trips = occupied_trips(summarize_trips(label_trips(segments))).checkpoint()
    found = vacant_cabs_near_pickups(trips, segments, rows_per_cell=rows_per_cell).collect()
    vacant = [s for s in segments.collect() if s.end_status == "E" and 0 < (s.end_ts - s.start_ts).total_seconds() <= 3600]
    expected = []
    for t in trips.collect():
        near = [(_km(s.start_lat, s.start_lon, t.start_lat, t.start_lon), s.taxi_id) for s in vacant if s.taxi_id != t.taxi_id and s.start_ts <= t.start_ts < s.end_ts]
        near = [x for x in near if x[0] <= 2]
        expected.append((t.taxi_id, t.trip_no, t.start_ts, len({cab for _, cab in near}), min(near)[0] if near else None))
    assert_same_rows([tuple(r) for r in found], expected)
    assert sum(r.vacant_cabs > 1 for r in found) > 3 and any(r.nearest_km is None for r in found)


def test_only_cabs_in_several_places_at_once_are_told_apart_by_id(spark):
    # Cab 1 has a long segment around others, cab 2 segments that follow each other.
    spans = [(1, 0, 4), (1, 1, 2), (1, 3, 4), (1, 4, 5), (2, 0, 2), (2, 2, 3), (3, 0, 4)]
    rows = [(i, cab, 7, DAY + dt.timedelta(minutes=a), DAY + dt.timedelta(minutes=b)) for i, (cab, a, b) in enumerate(spans)]
    vacant = spark.createDataFrame(rows, "segment_id long, other int, slot long, from_ts timestamp_ntz, to_ts timestamp_ntz")
    assert {r.segment_id for r in _with_crossed(vacant).collect() if r.crossed} == {0, 1, 2}


@pytest.mark.parametrize("seed, rows_per_chunk", [(3, 2_000_000), (4, 2_000_000), (5, 6)])
def test_first_figures_match_a_run_at_every_midnight(spark, seed, rows_per_chunk):
    rows = made_up_feed(seed, steps=50)
    # A clock that runs ahead: these segments arrive days before they start.
    rows += [(3000 + i, 1, DAY + dt.timedelta(days=2, minutes=i), *AIRPORT, "M", DAY + dt.timedelta(days=2, minutes=i + 1), 37.6, -122.39, "M", DAY + dt.timedelta(hours=9)) for i in range(2)]
    rows.append((3009, 1, DAY + dt.timedelta(hours=23), 37.6, -122.39, "M", DAY + dt.timedelta(hours=23, minutes=9), *AIRPORT, "M", DAY))
    found = {r.service_date: tuple(r)[1:] for r in revenue_restatement(_segments(spark, rows), rows_per_chunk).collect()}

    def daily(deliveries):
        return {r.service_date: (r.revenue, r.trip_count) for r in daily_revenue(moving_airport_trips(summarize_trips(label_trips(_segments(spark, deliveries))))).collect()}

    final, expected = daily(rows), {}
    days = sorted({r[2].date() for r in rows})
    for day in days:
        midnight = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        first = daily([r for r in rows if r[-1] < midnight] or rows[:0] or [(0, 0, None, None, None, None, DAY, 0.0, 0.0, None, DAY)]).get(day)
        if first or day in final:
            expected[day] = (*(first or (0.0, 0)), *final.get(day, (0.0, 0)))
    assert_same_rows([(k, *v) for k, v in found.items()], [(k, *v) for k, v in expected.items()])
    assert any(v[:2] != v[2:] for v in expected.values())


def _plain_vehicles(segments):
    """The rule as stated: each segment looks back for the latest open end."""
    order = lambda s: (s.start_ts, s.end_ts, s.segment_id)
    open_ends, vehicle = [], {}
    for s in sorted((s for s in segments if s.taxi_id == 0), key=order):
        fits = [e for e in open_ends if (e.end_lat, e.end_lon) == (s.start_lat, s.start_lon) and e.end_ts <= s.start_ts]
        if fits:
            last = max(fits, key=order)
            open_ends.remove(last)
            vehicle[s.segment_id] = vehicle[last.segment_id]
        else:
            vehicle[s.segment_id] = s.segment_id
        open_ends.append(s)
    for cab in {s.taxi_id for s in segments} - {0}:
        own = [s for s in segments if s.taxi_id == cab]
        vehicle |= dict.fromkeys((s.segment_id for s in own), min(own, key=order).segment_id)
    return [(s.segment_id, s.taxi_id, vehicle[s.segment_id]) for s in segments]


@pytest.mark.parametrize("places", [1, 2, 6])
def test_shared_cab_splits_like_the_sequential_rule(spark, places):
    # Several cars report as cab 0; with one place, all of them always touch it.
    rows = [(r[0] + 1009 * k, 0 if k else r[1], *r[2:]) for k in range(4) for r in made_up_feed(10 * places + k, cabs=2, steps=30, places=places)]
    segments = _segments(spark, rows)
    found = [tuple(r) for r in split_shared_cab(segments.repartition(5)).collect()]
    expected = _plain_vehicles(segments.collect())
    assert sorted(found) == sorted(expected)
    assert split_shared_cab(segments.limit(0)).count() == 0


def _plain_repair(segments):
    def fast(a, b):
        hours, km = (b.end_ts - a.start_ts).total_seconds() / 3600, _km(a.start_lat, a.start_lon, b.end_lat, b.end_lon)
        return km > 0 if hours == 0 else km / hours > 200

    out = []
    for cab in {s.taxi_id for s in segments}:
        own = sorted((s for s in segments if s.taxi_id == cab), key=lambda s: (s.start_ts, s.end_ts, s.segment_id))
        runs = []
        for s in own:
            last = runs[-1][-1] if runs else None
            if last and fast(last, last) and fast(s, s) and (last.end_lat, last.end_lon) == (s.start_lat, s.start_lon):
                runs[-1].append(s)
            else:
                runs.append([s])
        for run in runs:
            parts = [run] if not fast(run[0], run[-1]) else [[s] for s in run]
            out += [(p[0].segment_id, cab, p[0].start_ts, p[0].start_lat, p[0].start_lon, p[-1].end_ts, p[-1].end_lat, p[-1].end_lon, p[-1].end_status, len(p)) for p in parts]
    return out


@pytest.mark.parametrize("rows_per_chunk", [2_000_000, 5])
def test_jumps_are_bridged_like_the_sequential_rule(spark, rows_per_chunk):
    segments = _segments(spark, made_up_feed(6, steps=120, minutes=3))
    slices = plan_slices(segments, rows_per_chunk=rows_per_chunk)
    found = [tuple(r) for r in repair_gps_jumps(segments, slices).collect()]
    assert_same_rows(found, _plain_repair(segments.collect()))
    assert sum(r[-1] for r in found) == segments.count() and max(r[-1] for r in found) > 1


@pytest.mark.parametrize("rows_per_chunk", [2_000_000, 4])
def test_airport_waits_match_a_walk_along_each_cab(spark, rows_per_chunk):
    labelled = label_trips(_segments(spark, made_up_feed(8, steps=200, places=2))).checkpoint()
    here = lambda lat, lon: math.hypot(lat - AIRPORT[0], lon - AIRPORT[1]) <= 1 / 111
    rows = sorted(labelled.collect(), key=lambda s: (s.taxi_id, s.trip_no, s.seq))
    expected = []
    for i, s in enumerate(rows):
        follows = rows[i + 1 :]
        if not s.is_full or not here(s.end_lat, s.end_lon) or (follows and follows[0].taxi_id == s.taxi_id and follows[0].trip_no == s.trip_no):
            continue
        pickup = None
        for n in follows:
            if n.taxi_id != s.taxi_id:
                break
            if n.is_full:
                pickup = n.start_ts if here(n.start_lat, n.start_lon) else None
                break
            if not (here(n.start_lat, n.start_lon) and here(n.end_lat, n.end_lon)):
                break
        expected.append((s.taxi_id, s.trip_no, s.end_ts, pickup, None if pickup is None else int((pickup - s.end_ts).total_seconds())))
    found = [tuple(r) for r in site_queue_times(labelled, rows_per_chunk=rows_per_chunk).collect()]
    assert_same_rows(found, expected)
    assert sum(r[3] is not None for r in found) > 3 and any(r[3] is None for r in found)


def test_history_merges_by_value(spark):
    at = lambda m: DAY + dt.timedelta(minutes=m)
    feed = [(5, 1, at(0), 37.6, -122.4, "E", at(1), 37.7, -122.4, None, at(9)), (3, 1, at(0), 37.60000, -122.4, "E", at(1), 37.7, -122.4, "M", at(9)),
            (8, 1, at(0), 37.6, -122.4, "E", at(2), 37.7, -122.4, None, at(9))]
    logs = [(None, 1, at(0), 37.6, -122.4, "E", at(1), 37.7, -122.4, "E", None), (None, 2, at(0), 0.0, -122.4, "E", at(1), 37.7, -122.4, "M", None),
            (None, 2, at(0), -0.0, -122.4, "E", at(1), 37.7, -122.4, "E", None), (None, 1, at(0), 37.6, -122.4, "E", at(2), 37.7, -122.4, "E", None)]
    found = merged_history(_feed(spark, feed), _feed(spark, logs)).select("taxi_id", "end_ts", "end_status", "segment_id", "feed_rows", "log_rows").collect()
    assert_same_rows([tuple(r) for r in found], [(1, at(1), "M", 3, 2, 1), (1, at(2), "E", 8, 1, 1), (2, at(1), "E", None, 0, 2)])
