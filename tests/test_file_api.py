"""File-level readers and writers: layouts, round trips and malformed input."""

from __future__ import annotations

import glob
import os

import pytest

import cabtrail
from tests.test_hand_logs import SEGMENT_LOG


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)
    return folder


def _lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f) as fh:
            out.extend(fh.read().splitlines())
    return out


def test_segment_log_from_files_and_metrics(spark, scratch_dir):
    logs = _write(os.path.join(scratch_dir, "logs"), "a.segments", SEGMENT_LOG)
    segs = cabtrail.read_segment_log(spark, logs)
    measured = (
        segs.transform(cabtrail.with_distance)
        .transform(cabtrail.with_duration)
        .transform(cabtrail.with_speed)
        .transform(cabtrail.with_occupancy)
        .transform(cabtrail.flag_too_fast)
        .transform(cabtrail.flag_near_point, geometry="segment")
    )
    assert measured.count() == 16
    assert set(measured.columns) >= {"distance_km", "duration_h", "speed_kmh", "is_full", "too_fast", "near_airport"}


def test_drop_malformed_keeps_complete_rows(spark):
    df = spark.createDataFrame([(1, 2.0), (None, 1.0), (3, None)], "a int, b double")
    assert cabtrail.drop_malformed(df, ["a", "b"]).count() == 1


def test_trip_text_and_parquet_round_trips(spark, scratch_dir):
    logs = _write(os.path.join(scratch_dir, "logs"), "a.segments", SEGMENT_LOG)
    segs = cabtrail.with_segment_metrics(cabtrail.read_segment_log(spark, logs))
    trips = cabtrail.summarize_trips(cabtrail.label_trips(segs, order=["start_ts", "end_ts", "start_lat", "start_lon", "end_lat", "end_lon", "end_status", "file_name", "line_no"]))
    for fmt in ("text", "parquet"):
        path = os.path.join(scratch_dir, f"trips_{fmt}")
        cabtrail.write_trips(trips, path, format=fmt)
        back = cabtrail.read_trips(spark, path, format=fmt)
        assert back.count() == trips.count()
        want = sorted(round(r[0], 9) for r in trips.select("distance_km").collect())
        got = sorted(round(r[0], 9) for r in back.select("distance_km").collect())
        assert got == want
