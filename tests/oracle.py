"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import pandas as pd


def duckdb_result(sql: str, root: str) -> list[dict]:
    """Rows of ``sql`` run by DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    table = con.execute(sql).to_arrow_table()
    return Result(table.column_names, table.to_pylist())


class Result:
    def __init__(self, columns, records):
        self.columns = columns
        self.records = records

    def __len__(self):
        return len(self.records)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same(spark_df, expected: "Result", ordered: bool = False) -> None:
    cols = spark_df.columns
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    want = rows_of(expected.records, cols)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
