"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "wallet_transaction",
    "cashout_export",
    "sheet_export",
    "funding_sheet",
    "route_sheet_column",
    "route_registry",
    "holiday_calendar",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        f = float(value)
        return "nan" if math.isnan(f) else f
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _sort_key(value):
    if isinstance(value, float):
        return repr(round(value, 2))
    if isinstance(value, tuple):
        return tuple(_sort_key(v) for v in value)
    return repr(value)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=lambda r: tuple(_sort_key(v) for v in r))


def assert_matches_sql(df, sql: str, data_dir: str, rel_tol: float = 1e-9) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    got = normalised([tuple(r) for r in df.collect()])
    want = normalised(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, w)
            elif isinstance(a, tuple) and isinstance(b, tuple):
                assert len(a) == len(b) and all(
                    math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6) if isinstance(x, float) and isinstance(y, float) else x == y
                    for x, y in zip(a, b)
                ), (g, w)
            else:
                assert a == b, (g, w)
