"""Approximate summaries stay within their stated error; models behave on the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cabtrail.plans import pipelines as P
from cabtrail.plans import reports
from cabtrail.streaming import feed_streams
from cabtrail.streaming.store import FEED_SCHEMA
from tests.support import scale_dir

FOLDER = "sf0.01"


def test_quantiles_within_rank_error(spark):
    folder = scale_dir(FOLDER)
    dists = sorted(r[0] for r in P.feed_occupied_trips(spark, folder).select("distance_km").collect())
    n = len(dists)
    for row in reports.approx_trip_distance_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, d in enumerate(dists) if d == row["distance_km"]]
        assert ranks, "value must be one of the data's"
        assert min(abs(r - row["q"] * n) for r in ranks) <= 0.01 * n


def test_distinct_taxis_within_five_percent(spark):
    folder = scale_dir(FOLDER)
    exact = {
        r["d"]: r["n"]
        for r in P.metric_segments(spark, folder)
        .groupBy(F.col("start_ts").cast("date").alias("d"))
        .agg(F.countDistinct("taxi_id").alias("n"))
        .collect()
    }
    got = {r["service_date"]: r["taxis"] for r in reports.approx_distinct_taxis_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_top_cells_cover_the_heaviest(spark):
    folder = scale_dir(FOLDER)
    occ = P.feed_occupied_trips(spark, folder)
    n = occ.count()
    exact = {
        (r["a"], r["b"]): r["c"]
        for r in occ.groupBy(F.floor(F.col("start_lat") * 100).alias("a"), F.floor(F.col("start_lon") * 100).alias("b"))
        .agg(F.count("*").alias("c"))
        .collect()
    }
    got = {(r["cell_lat"], r["cell_lon"]): r["trip_count"] for r in reports.approx_top_pickup_cells(spark, folder).collect()}
    assert len(got) == min(20, len(exact))
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert all(k in got for k, c in exact.items() if c > twentieth + 0.002 * n)


def test_hotspots_and_disagreement_read_kept_rows_instead_of_the_feed(spark, scratch_dir):
    # Cabs made up for this test; each drives twelve rides from place to place.
    start = dt.datetime(2010, 1, 4, 8)
    rows = []
    for k in range(48):
        cab, step = divmod(k, 12)
        begin, end = start + dt.timedelta(minutes=10 * step), start + dt.timedelta(minutes=10 * step + 9)
        rows.append((k, cab, begin, 37.7 + k / 500, -122.4, "M", end, 37.7 + (k + 1) / 500, -122.4, "M" if k % 3 else "E", end))
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{scratch_dir}/gps_segments.parquet")
    clusters, cabs = reports.pickup_hotspot_clusters(spark, scratch_dir), reports.stitcher_disagreement(spark, scratch_dir)
    assert clusters.count() == 8 and cabs.count() == 4
    assert not clusters.inputFiles() and not cabs.inputFiles()


def test_hotspots_cover_all_pickups(spark):
    folder = scale_dir(FOLDER)
    clusters = reports.pickup_hotspot_clusters(spark, folder).collect()
    assert len(clusters) == 8
    assert sum(r["trip_count"] for r in clusters) == P.feed_occupied_trips(spark, folder).count()


def test_forecast_covers_next_week(spark):
    folder = scale_dir(FOLDER)
    last = reports.daily_airport_revenue(spark, folder).agg(F.max("service_date")).first()[0]
    rows = sorted(reports.daily_revenue_forecast(spark, folder).collect(), key=lambda r: r["horizon_day"])
    assert [r["service_date"] for r in rows] == [last + dt.timedelta(days=i) for i in range(1, 8)]
    assert all(r["forecast_revenue"] is not None for r in rows)


def _exact_window_counts(segments):
    ten_min = F.floor(F.unix_timestamp(F.col("start_ts").cast("string"), "yyyy-MM-dd HH:mm:ss") / 600)
    return {r["w"]: r["n"] for r in segments.groupBy(ten_min.alias("w")).agg(F.count("*").alias("n")).collect()}


def _window_key(ts):
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() // 600)


def test_watermark_counts_exact_in_one_batch(spark):
    folder = scale_dir("sf0.001")
    exact = _exact_window_counts(P.metric_segments(spark, folder))
    got = {_window_key(r["window_start"]): r["segments"] for r in feed_streams.stream_watermark_late_drop(spark, folder).collect()}
    assert got == exact


def test_rows_behind_the_watermark_are_dropped(spark, scratch_dir):
    import os

    from cabtrail.plans.tables import table
    from cabtrail.streaming import transforms

    feed = table(spark, scale_dir("sf0.001"), "gps_segments")
    cut, cut2 = feed.agg(F.expr("percentile_approx(start_ts, array(0.5, 0.75))")).first()[0]
    landing = os.path.join(scratch_dir, "landing")
    # Three delivery files: two of recent segments, then one of segments from
    # well before the watermark.  Spark drops late rows against the watermark
    # of the previous batch, so the third batch is the one that sees them late.
    feed.filter((F.col("start_ts") >= F.lit(cut)) & (F.col("start_ts") < F.lit(cut2))).coalesce(1).write.parquet(
        os.path.join(landing, "1")
    )
    feed.filter(F.col("start_ts") >= F.lit(cut2)).coalesce(1).write.parquet(os.path.join(landing, "2"))
    old = feed.filter(F.col("start_ts") < F.lit(cut - dt.timedelta(hours=3)))
    old.coalesce(1).write.parquet(os.path.join(landing, "3"))
    stream = transforms.feed_source(spark, os.path.join(landing, "*", "*.parquet"), feed.schema, max_files_per_trigger=1)
    root = os.path.join(scratch_dir, "run")
    got = {
        _window_key(r["window_start"]): r["segments"]
        for r in feed_streams._upsert_log(spark, transforms.windowed_counts(stream), root, ["window_start"]).collect()
    }
    recent = P.metric_segments(spark, scale_dir("sf0.001")).filter(F.col("start_ts") >= F.lit(cut))
    assert got == _exact_window_counts(recent)
