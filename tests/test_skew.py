"""Hot keys: results stay whole and exact when one key holds a large share of rows."""

import datetime as dt

from pyspark.sql import functions as F

from feedweave.operators import likes as lk
from feedweave.operators import snapshot as snap


def test_latest_per_key_with_a_hot_key(spark):
    # Made-up records: key 'hot' holds a third of them, spread over many files.
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{i}"
        rows.append((key, f"f{i % 17:02d}", i, dt.datetime(2026, 3, 2) + dt.timedelta(hours=i % 17), f"v{i}"))
    df = spark.createDataFrame(rows, "key string, feed_file string, first_line int, landed_at timestamp, value string").repartition(9)
    got = {r["key"]: r["value"] for r in snap.latest_per_key(df, ["value"]).collect()}
    hot = max((r for r in rows if r[0] == "hot"), key=lambda r: (r[3], r[1], r[2]))
    assert got["hot"] == hot[4]
    assert len(got) == 1 + sum(1 for r in rows if r[0] != "hot")


def test_enrich_without_broadcast_matches(spark):
    # Made-up likes: one owner receives most of them.
    handles = spark.createDataFrame(
        [("star", "F", 30)] + [(f"u{i}", "M" if i % 2 else "F", 20) for i in range(200)], "handle string, gender string, age int"
    )
    likes = spark.createDataFrame(
        [(i, f"u{i % 200}", "star" if i % 4 else f"u{(i * 7) % 200}") for i in range(4000)], "seq_no bigint, actor string, owner string"
    )
    shuffled = lk.enrich(likes, lk.gender_lookup(handles, max_broadcast_rows=None))
    broadcast = lk.enrich(likes, lk.gender_lookup(handles))
    key = lambda df: sorted((r["seq_no"], r["pair"]) for r in df.collect())
    assert key(shuffled) == key(broadcast)
    assert shuffled.where(F.col("owner") == "star").count() == 3000
