"""Run reference SQL in DuckDB over landed tables and compare row multisets."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["profile_feed", "feed_files", "profile_export", "name_counts", "like_log", "handle_profiles"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
