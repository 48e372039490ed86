"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["stations", "observations", "raw_readings", "forecasts", "station_pages", "alerts",
          "settings", "setting_changes"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dict):
        return ("m", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("s", tuple(_norm(x) for x in v))
    return ("v", v)


def rows_of_spark(df) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        vals = []
        for x in r:
            if isinstance(x, list) and x and isinstance(x[0], dict) and set(x[0]) == {"key", "value"}:
                x = {e["key"]: e["value"] for e in x}
            vals.append(_norm(x))
        out.append(tuple(vals))
    return sorted(out, key=repr), cols


def assert_same(df, con, sql: str, check_columns: bool = True) -> None:
    got = rows_of_spark(df)
    exp, cols = rows_of_duck(con, sql)
    if check_columns:
        assert list(df.columns) == cols, (df.columns, cols)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
