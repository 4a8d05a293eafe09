"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "sales_detail", "sales_abstract", "mismapping", "chroniclist", "multivitamin", "allminmax", "stock",
    "voucher_rows", "ledger_rows", "name_master", "tax_treatment", "delivery_log", "dump_lines",
    "documents", "benchmark",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> tuple[Counter, list[str]]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows), names


def assert_same(df, con, sql: str) -> None:
    cols = df.columns
    expected, names = duck_rows(con, sql, cols)
    assert sorted(names) == sorted(cols), (names, cols)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
