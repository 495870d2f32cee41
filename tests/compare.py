"""Order-insensitive comparison of a Spark result with DuckDB SQL over the
same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("ride_events", "ride_fares", "telemetry_frames", "search_lines", "request_lines",
          "billing_feed", "quotations", "quotation_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return ("null",)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("t", v.value // 1000)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if v is pd.NaT else v) for v in rec))
    return sorted(out)


def spark_rows(df) -> list[tuple]:
    pdf = pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns)
    return rows_of(pdf)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        pdf = pd.DataFrame(cur.fetchall(), columns=cols)
    finally:
        con.close()
    return rows_of(pdf)


def assert_same(df, data_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = sql_rows(data_dir, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
