"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from collections import Counter

import duckdb

FEED_TABLES = ["circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying",
               "driver_updates", "status"]


def duck(landing: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.11g}")
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def sql_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in res.fetchall())


def assert_same(df, con, sql, columns=None):
    cols = columns or df.columns
    got = rows_of(df, cols)
    want = sql_rows(con, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
