"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("weather_sites", "landed_forecasts", "raw_weather_hourly")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return canonical([tuple(r) for r in df.collect()])


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(source_dir)
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    return cols, canonical(rows)


def assert_same(df, source_dir: str, sql: str) -> None:
    cols, expected = duck_rows(source_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, (a, b)


def duck_over(source_dir: str, extra_raw: str | None = None, raw_filter: str | None = None) -> duckdb.DuckDBPyConnection:
    """DuckDB views over a table folder; the raw view may add rows from Parquet files and be filtered."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if name == "raw_weather_hourly":
            sql = f"SELECT * FROM read_parquet('{path}')"
            if extra_raw:
                sql += f" UNION ALL SELECT * FROM read_parquet('{extra_raw}/**/*.parquet')"
            if raw_filter:
                sql = f"SELECT * FROM ({sql}) r WHERE {raw_filter}"
            con.execute(f"CREATE VIEW {name} AS {sql}")
        else:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same_on(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    rel = con.sql(sql)
    assert df.columns == rel.columns, (df.columns, rel.columns)
    expected = canonical(rel.fetchall())
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, (a, b)
