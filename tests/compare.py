"""Run a Spark job and its DuckDB statement over the same tables and compare the rows as multisets."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = ("mls_properties", "mls_photos", "mls_open_houses", "agent_roster", "fact_listings", "serving_listings",
          "price_predictions", "stage_tracking", "feed_landings", "portal_export", "city_lookup", "geo_areas",
          "dim_photos", "dim_open_houses", "open_house_pages", "geocode_cache")


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def diff(spark_rows, duck_rows, limit=5):
    a, b = canon(spark_rows), canon(duck_rows)
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_spark = list((ca - cb).elements())[:limit]
    only_duck = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_spark}; only duckdb: {only_duck}"
