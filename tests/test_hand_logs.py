"""Hand-written segment logs through parsing, stitching, revenue and the file-to-file jobs.

All rows below are made up for the tests; each isolates one rule (a bent
ride, one fast segment of two, a far segment pointing at the airport, a ride
due north through it, a round trip, a drop-off and a pick-up hours apart at
the same point, zero and negative durations, and malformed lines).
"""

from __future__ import annotations

import glob
import os

import pytest
from cabtrail.operators.revenue import airport_trips, daily_revenue, moving_airport_trips, total_revenue
from cabtrail.plans import jobs
from cabtrail.sources.segment_log import malformed_segment_lines, read_segments, read_text_lines

# Made-up segment log: taxi, start, start fix, start status, end, end fix, end status.
SEGMENT_LOG = """\
1,'2010-03-01 08:00:00',37.61,-122.39,'E','2010-03-01 08:01:00',37.62,-122.38,'E'
1,'2010-03-01 08:01:00',37.62,-122.38,'E','2010-03-01 08:03:00',37.64,-122.40,'M'
1,'2010-03-01 08:03:00',37.64,-122.40,'M','2010-03-01 08:08:00',37.70,-122.39,'M'
1,'2010-03-01 08:08:00',37.70,-122.39,'M','2010-03-01 08:09:00',37.705,-122.395,'E'
2,'2010-03-01 09:00:00',37.62,-122.38,'M','2010-03-01 09:02:00',37.63,-122.39,'M'
2,'2010-03-01 09:02:00',37.63,-122.39,'M','2010-03-01 09:03:00',37.78,-122.41,'M'
3,'2010-03-01 23:58:00',37.72131,-122.47896,'M','2010-03-02 00:02:00',37.74131,-122.49896,'M'
4,'2010-03-02 10:00:00',37.61,-122.37896,'M','2010-03-02 10:03:00',37.63,-122.37896,'M'
5,'2010-03-02 11:00:00',37.62,-122.38,'M','2010-03-02 11:02:00',37.63,-122.39,'M'
5,'2010-03-02 11:02:00',37.63,-122.39,'M','2010-03-02 11:04:00',37.62,-122.38,'M'
6,'2010-03-02 12:00:00',37.64,-122.40,'M','2010-03-02 12:04:00',37.62,-122.38,'M'
6,'2010-03-02 12:04:00',37.62,-122.38,'M','2010-03-02 15:00:00',37.62,-122.38,'E'
6,'2010-03-02 15:00:00',37.62,-122.38,'E','2010-03-02 15:05:00',37.60,-122.42,'M'
7,'2010-03-03 07:00:00',37.62,-122.38,'M','2010-03-03 07:00:00',37.63,-122.39,'M'
8,'2010-03-03 07:00:00',37.62,-122.38,'M','2010-03-03 07:00:00',37.62,-122.38,'M'
9,'2010-03-03 07:01:00',37.62,-122.38,'M','2010-03-03 07:00:00',37.78,-122.41,'M'
"""

# Made-up malformed lines mixed with two odd but valid ones (ids 14 and 15).
MALFORMED_LOG = """\
10,NULL,NULL,NULL,NULL,'2010-03-01 08:01:00',37.62,-122.38,'M'
11,'2010-03-01 08:00:00',37.61,-122.39,'M','2010-03-01 08:01:00',37.62
x,'2010-03-01 08:00:00',37.61,-122.39,'M','2010-03-01 08:01:00',37.62,-122.38,'M'
13,'2010-03-01 08:00:00',37.61,-122.39,'M','2010-03-01 08:01:00',37.62,-122.38,E
14,'2010-03-01 08:00:00',37.61,-122.39,'M','2010-03-01 08:01:00',37.62,-122.38,NULL
15,'2010-03-01 08:00:00',37.61,-122.39,,'2010-03-01 08:01:00',37.62,-122.38,'M',extra
16,'2010-02-30 08:00:00',37.61,-122.39,'M','2010-03-02 08:01:00',37.62,-122.38,'M'
17,'2010-03-01 08:00:00',NaN,-122.39,'M','2010-03-01 08:01:00',37.62,-122.38,'M'
 18 ,'2010-03-01 08:00:00', 37.61 ,-122.39,'M','2010-03-01 08:01:00',37.62,-122.38,'M'\r
19,'2010-03-01 08:00:00 x',37.61,-122.39,'M','2010-03-01 08:01:00',37.62,-122.38,'M'

taxi_id,start_time,start_lat,start_lon,start_status,end_time,end_lat,end_lon,end_status
"""

# Made-up trip endpoint lines: id, start epoch, start fix, end epoch, end fix.
ENDPOINT_LINES = """\
1 1267430400 37.0 -122.0 1267434000 38.0 -122.0
2 1267430400 37.62 -122.38 1267431600 37.78 -122.41
3 1267430400 37.78 -122.41 1267431600 37.62 -122.380000
4 1267430400 37.62 -122.38 1267430460 37.62 -122.38
"""


def lines_df(spark, text, file_name="logs/a.segments"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.split("\n")[:-1])]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_parser_keeps_and_drops(spark):
    lines = lines_df(spark, MALFORMED_LOG)
    kept = {r["taxi_id"]: r["end_status"] for r in read_segments(lines).collect()}
    assert kept == {14: "U", 15: "M", 18: "M"}
    rejected = malformed_segment_lines(lines).count()
    assert rejected + len(kept) == lines.count()


def test_trips_and_revenue(spark):
    lines = lines_df(spark, SEGMENT_LOG)
    assert read_segments(lines).count() == 16
    trips = jobs.reconstruct_trips(lines).cache()
    assert trips.count() == 13
    assert trips.filter("is_full").count() == 10
    total = total_revenue(airport_trips(trips)).first()
    assert total["trip_count"] == 7
    assert total["total_revenue"] == pytest.approx(120.752067, abs=1e-5)
    daily = {r["service_date"].isoformat(): (r["revenue"], r["trip_count"]) for r in daily_revenue(moving_airport_trips(trips)).collect()}
    assert daily["2010-03-01"] == (pytest.approx(63.021039, abs=1e-5), 3)
    assert daily["2010-03-02"] == (pytest.approx(19.036210, abs=1e-5), 2)
    assert daily["2010-03-03"] == (pytest.approx(35.444817, abs=1e-5), 1)
    fares = {(r["taxi_id"], r["trip_no"]): r["fare"] for r in airport_trips(trips).collect()}
    assert fares[(5, 1)] == pytest.approx(3.25)
    assert fares[(2, 1)] == pytest.approx(35.444817, abs=1e-5)


def test_alternative_readings(spark):
    lines = lines_df(spark, SEGMENT_LOG)
    trips = jobs.reconstruct_trips(lines, geometry="segment", too_fast_rule="any")
    total = total_revenue(airport_trips(trips, distance="path")).first()
    assert total["trip_count"] == 7
    assert total["total_revenue"] == pytest.approx(93.663736, abs=1e-5)


def test_chained_trips_merge_rides_at_one_point(spark, scratch_dir):
    lines = lines_df(spark, SEGMENT_LOG)
    total = jobs.chained_trip_revenue_report(
        spark, lines, os.path.join(scratch_dir, "trips"), os.path.join(scratch_dir, "total")
    ).first()
    assert total["trip_count"] == 6
    assert total["total_revenue"] == pytest.approx(113.52906, abs=1e-4)


def test_airport_revenue_report_files(spark, scratch_dir):
    lines = lines_df(spark, SEGMENT_LOG)
    out = {k: os.path.join(scratch_dir, k) for k in ("trips", "total", "over_time")}
    daily = jobs.airport_revenue_report(spark, lines, out["trips"], out["total"], out["over_time"]).daily
    assert daily.count() == 3

    def read(path):
        text = []
        for f in sorted(glob.glob(os.path.join(path, "part-*"))):
            with open(f) as fh:
                text.append(fh.read().splitlines())
        return text

    trip_files = [line for part in read(out["trips"]) for line in part]
    assert len(trip_files) == 10 and all(len(line.split(",")) == 10 for line in trip_files)
    total_lines = [line for part in read(out["total"]) for line in part]
    assert len(total_lines) == 2
    assert float(total_lines[0]) == pytest.approx(120.752067, abs=1e-5) and total_lines[1] == "7"
    for part in read(out["over_time"]):
        dates = [line.split("\t")[0] for line in part]
        assert dates == sorted(dates)
    # Rerunning replaces the output instead of adding to it.
    jobs.airport_revenue_report(spark, lines, out["trips"], out["total"], out["over_time"])
    assert sum(len(p) for p in read(out["trips"])) == 10


def test_stored_trips_round_trip(spark, scratch_dir):
    lines = lines_df(spark, SEGMENT_LOG)
    path = os.path.join(scratch_dir, "trips")
    written = jobs.trip_reconstruction_job(lines, path)
    back = jobs.stored_trips(spark, path)
    cols = ["taxi_id", "duration_h", "start_lat", "start_lon", "end_lat", "end_lon", "is_full", "too_fast", "near_airport", "start_ts"]
    assert sorted(tuple(r) for r in written.select(*cols).collect()) == sorted(tuple(r) for r in back.select(*cols).collect())


def test_text_files_read_like_tables(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "logs")
    os.makedirs(os.path.join(folder, "_temporary"))
    with open(os.path.join(folder, "a.segments"), "w") as fh:
        fh.write(SEGMENT_LOG)
    with open(os.path.join(folder, "_temporary", "b.segments"), "w") as fh:
        fh.write(SEGMENT_LOG)
    assert read_segments(read_text_lines(spark, folder)).count() == 16


def test_endpoint_distribution(spark):
    lines = lines_df(spark, ENDPOINT_LINES, "endpoints/a.txt")
    dist = {round(r["distance_km"], 6): r["trip_count"] for r in jobs.distance_report(lines).collect()}
    assert dist == {0.0: 1, 17.985932: 2, 111.195084: 1}


def test_endpoint_bad_line_fails_job(spark):
    lines = lines_df(spark, ENDPOINT_LINES + "5 1267430400 37.0\n", "endpoints/a.txt")
    with pytest.raises(Exception, match="unparsable trip endpoint line"):
        jobs.distance_report(lines).count()


def test_zero_and_negative_durations(spark):
    lines = lines_df(spark, SEGMENT_LOG)
    segs = jobs.line_segments(lines).select("taxi_id", "too_fast", "speed_kmh").collect()
    by_taxi = {r["taxi_id"]: r for r in segs}
    assert by_taxi[7]["too_fast"] and by_taxi[7]["speed_kmh"] is None
    assert not by_taxi[8]["too_fast"]
    assert not by_taxi[9]["too_fast"] and by_taxi[9]["speed_kmh"] < 0


def test_session_time_zone_does_not_matter(spark):
    lines = lines_df(spark, SEGMENT_LOG)
    before = sorted(tuple(r) for r in jobs.reconstruct_trips(lines).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(tuple(r) for r in jobs.reconstruct_trips(lines).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_cli_exit_codes(scratch_dir):
    import subprocess
    import sys

    logs = os.path.join(scratch_dir, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "a.segments"), "w") as fh:
        fh.write(SEGMENT_LOG)
    out = [os.path.join(scratch_dir, k) for k in ("trips", "total", "over_time")]
    ok = subprocess.run(
        [sys.executable, "-m", "cabtrail.plans.cli", "--master", "local[2]", "airport-revenue", logs, *out],
        capture_output=True, text=True, timeout=600,
    )
    assert ok.returncode == 0, ok.stderr[-2000:]
    bad_endpoints = os.path.join(scratch_dir, "endpoints")
    os.makedirs(bad_endpoints)
    with open(os.path.join(bad_endpoints, "a.txt"), "w") as fh:
        fh.write(ENDPOINT_LINES + "5 1267430400 37.0\n")
    failed = subprocess.run(
        [sys.executable, "-m", "cabtrail.plans.cli", "--master", "local[2]", "distances", bad_endpoints, os.path.join(scratch_dir, "d")],
        capture_output=True, text=True, timeout=600,
    )
    assert failed.returncode == 1


def test_log_ingest_replaces_only_the_same_files(spark, scratch_dir):
    seg_out, bad_out = os.path.join(scratch_dir, "segs"), os.path.join(scratch_dir, "bad")
    first = lines_df(spark, SEGMENT_LOG, "logs/a.segments")
    second = lines_df(spark, MALFORMED_LOG, "logs/b.segments")
    jobs.segment_log_ingest(first, seg_out, bad_out)
    jobs.segment_log_ingest(second, seg_out, bad_out)
    jobs.segment_log_ingest(first, seg_out, bad_out)
    stored = spark.read.parquet(seg_out)
    assert stored.count() == 16 + 3
    assert spark.read.parquet(bad_out).count() == second.count() - 3


def test_ingested_file_counts_once_when_it_comes_again_with_others(spark, scratch_dir):
    seg_out, bad_out = os.path.join(scratch_dir, "segs"), os.path.join(scratch_dir, "bad")
    first = lines_df(spark, SEGMENT_LOG, "logs/a.segments")
    both = first.unionByName(lines_df(spark, MALFORMED_LOG, "logs/b.segments"))
    jobs.segment_log_ingest(first, seg_out, bad_out)
    jobs.segment_log_ingest(both, seg_out, bad_out)
    segments, rejected = jobs.ingested_lines(spark, seg_out, bad_out)
    assert segments.count() == 16 + 3
    assert segments.count() + rejected.count() == both.count()


def test_endpoint_rule_gives_the_same_trips_over_several_text_files(spark, scratch_dir):
    from cabtrail.sources.segment_log import read_text_lines

    lines = SEGMENT_LOG.splitlines(keepends=True)
    pieces = [lines[:2], lines[2:3], lines[3:]]
    for k, piece in enumerate(pieces):
        with open(os.path.join(scratch_dir, f"{k}.segments"), "w") as fh:
            fh.writelines(piece)

    def trips(source):
        found = jobs.rebuild_occupied_trips(source, stitcher="chain")
        return sorted(tuple(r) for r in found.select("taxi_id", "start_ts", "duration_h", "start_lat", "end_lat").collect())

    expected = trips(lines_df(spark, SEGMENT_LOG, "logs/a.segments"))
    assert expected and trips(read_text_lines(spark, scratch_dir)) == expected


def test_cli_stages_chain_through_text_files(scratch_dir):
    import subprocess
    import sys

    logs = os.path.join(scratch_dir, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "a.segments"), "w") as fh:
        fh.write(SEGMENT_LOG)
    trips, total, over_time, daily = (os.path.join(scratch_dir, k) for k in ("trips", "total", "over_time", "daily"))
    for args in (
        ["reconstruct", logs, trips],
        ["total-revenue", trips, total],
        ["revenue-over-time", trips, over_time],
        ["daily-revenue", trips, daily],
    ):
        run = subprocess.run(
            [sys.executable, "-m", "cabtrail.plans.cli", "--master", "local[2]", *args],
            capture_output=True, text=True, timeout=600,
        )
        assert run.returncode == 0, run.stderr[-2000:]

    def lines(path):
        out = []
        for f in sorted(glob.glob(os.path.join(path, "part-*"))):
            with open(f) as fh:
                out.extend(fh.read().splitlines())
        return out

    assert float(lines(total)[0]) == pytest.approx(120.752067, abs=1e-5) and lines(total)[1] == "7"
    assert len(lines(over_time)) == 6
    days = [line.split("\t") for line in lines(daily)]
    assert [d[0] for d in days] == ["2010-03-01", "2010-03-02", "2010-03-03"]
    assert [int(d[2]) for d in days] == [3, 2, 1]
