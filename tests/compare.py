"""Comparing a Spark result with an independent DuckDB statement of it, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["cad_calls", "vehicle_log", "crime_reports", "service_issues", "tickets", "ticket_payments",
          "ticket_rulings", "case_actions", "parcels", "map_regions", "street_segments", "address_rules",
          "building_records", "food_records", "land_bank_records", "finance_records"]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), 2)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duckdb_rows(root: str, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v, digits) for v in row) for row in cur.fetchall())


def assert_same(df, root: str, sql: str, digits: int = 6) -> None:
    names, expected = duckdb_rows(root, sql, digits)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df, digits)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
