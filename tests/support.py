"""Comparing a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("observations", "archive_lines", "archive_lines_1940s", "date_ranges", "record_layout", "record_layout_1940s")


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 dataset folders."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got_sorted = sorted(got, key=_sort_key)
    want_sorted = sorted(want, key=_sort_key)
    for g, w in zip(got_sorted, want_sorted):
        assert len(g) == len(w), (g, w)
        assert all(_close(a, b) for a, b in zip(g, w)), f"row {g} != {w}"
