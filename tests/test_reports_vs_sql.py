"""Every report with reference SQL matches it on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from cabtrail.plans import reports
from cabtrail.plans.sql import available, reference_sql
from tests.support import assert_same_rows, duckdb_rows, scale_dir

REPORTS = [name for name in available() if hasattr(reports, name)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, name, scale):
    folder = scale_dir(scale)
    df = getattr(reports, name)(spark, folder)
    cols, expected = duckdb_rows(reference_sql(name), folder)
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, label=name)
