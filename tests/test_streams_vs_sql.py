"""Final results of the streaming and replay runs match their reference SQL (sf0.001 and the odd tables)."""

from __future__ import annotations

import pytest

from cabtrail.plans.sql import available, reference_sql
from cabtrail.streaming import feed_streams
from tests.support import assert_same_rows, duckdb_rows, scale_dir

STREAMS = [name for name in available() if hasattr(feed_streams, name)]


def _cases():
    for name in STREAMS:
        yield name, "sf0.001"
        # On the odd tables some copies of a segment differ beyond received_at,
        # so one row per segment cannot equal the distinct rows; that case has
        # its own test below.
        if name != "stream_segment_dedup":
            yield name, "odd"


@pytest.mark.parametrize(("name", "scale"), list(_cases()))
def test_stream_matches_reference_sql(spark, name, scale):
    folder = scale_dir(scale)
    df = getattr(feed_streams, name)(spark, folder)
    cols, expected = duckdb_rows(reference_sql(name), folder)
    assert sorted(df.columns) == sorted(cols), f"{name}: columns {df.columns} vs {cols}"
    actual = [tuple(r) for r in df.select(*cols).collect()]
    assert_same_rows(actual, expected, label=name)


def test_dedup_keeps_one_delivered_copy_per_segment(spark):
    from cabtrail.plans.tables import table

    folder = scale_dir("odd")
    got = feed_streams.stream_segment_dedup(spark, folder)
    cols = got.columns
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len({r[0] for r in rows})
    delivered = {tuple(r) for r in table(spark, folder, "gps_segments").select(*cols).collect()}
    assert {r[0] for r in rows} == {r[0] for r in delivered}
    # NaN never equals itself, so compare rows through their text form.
    as_text = {repr(r) for r in delivered}
    assert all(repr(r) in as_text for r in rows)
