"""Helpers shared by the tests: data folders, DuckDB reference runs, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable
from pathlib import Path

FLEET_TABLES = ("gps_segments", "segment_lines", "endpoint_lines", "trip_lines", "poi_sites")


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return Path(os.environ["TEST_DATA_DIR"])


def scale_dir(scale: str) -> str:
    return str(data_root() / scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Runs reference SQL in DuckDB over the folder's tables (as views under their names)."""
    import duckdb

    con = duckdb.connect()
    try:
        for name in FLEET_TABLES:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return v
    if hasattr(v, "item") and not isinstance(v, (dt.date, dt.datetime)):
        return v.item()
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, v if math.isfinite(v) else float('inf')))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def same_value(a, b, rel: float = 1e-7, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple], label: str = "", **tol) -> None:
    """Compares two row multisets, floats within tolerance, order ignored."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{label}: row {i} width {len(ra)} vs {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert same_value(x, y, **tol), f"{label}: row {i} col {j}: {x!r} != {y!r}\n  {ra}\n  {re_}"
