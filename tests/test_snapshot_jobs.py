"""Current profiles and their history, and how names are written."""

import os

import pytest
from pyspark.sql import functions as F

from feed_lines import feed_table
from feedweave.functions.text import name_shape
from feedweave.operators import records as rec
from feedweave.plans import feed_jobs, snapshot_jobs


def _feed(*records):
    return "".join("|R||L|\n" + "".join(f"{n}||{v}|L|\n" for n, v in r) for r in records)


def _landed(spark, *names):
    rows = [(n, i) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "file_name string, n int").select("file_name", F.timestamp_seconds("n").alias("landed_at"))


def test_history_has_a_version_per_change(spark):
    texts = {
        "a": _feed([("userid", "1"), ("city", "Oslo")], [("userid", "2")]),
        "b": _feed([("city", "Oslo"), ("userid", "1")]),
        "c": _feed([("userid", "1"), ("city", "Rome")], [("userid", "1"), ("city", "Bern"), ("city", "Rome")]),
        "d": _feed([("userid", "1"), ("city", "Oslo")]),
    }
    ordered = rec.with_write_order(feed_jobs.keyed_records(feed_table(spark, texts)), _landed(spark, *texts))
    got = snapshot_jobs.profile_versions(ordered).selectExpr(
        "key", "version", "unix_seconds(valid_from)", "unix_seconds(valid_to)", "profile['city']"
    )
    assert sorted(map(tuple, got.collect())) == [
        ("1", 1, 0, 2, "Oslo"),
        ("1", 2, 2, 3, "Bern,Rome"),
        ("1", 3, 3, None, "Oslo"),
        ("2", 1, 0, None, None),
    ]


def test_current_versions_equal_the_snapshot(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    now = snapshot_jobs.profile_history(spark, folder).where("valid_to IS NULL")
    now = {r["key"]: r["profile"] for r in now.collect()}
    snapshot = {r["key"]: r for r in feed_jobs.snapshot_load(spark, folder).collect()}
    assert now.keys() == snapshot.keys()
    for key, row in snapshot.items():
        known = {n: row[c] for n, c in rec.ATTRIBUTE_COLUMNS if row[c]}
        assert now[key] == known | row["extra"]


def test_answers_match_a_plain_count(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {r["key"]: (r["over_100"], r["male_over_100"], r["most_likes"]) for r in snapshot_jobs.profile_answers_from_feed(spark, folder).collect()}
    rows = feed_jobs.snapshot_load(spark, folder).collect()

    def number(text):
        return int(text) if text.lstrip("-").isdecimal() and text.isascii() else -(1 << 40)

    most = max(number(r["likes_received"]) for r in rows)
    want = {r["key"]: (number(r["friend_count"]) > 100, number(r["friend_count"]) > 100 and r["gender"] == "male", number(r["likes_received"]) == most) for r in rows}
    assert got == {k: v for k, v in want.items() if any(v)}


def test_snapshot_rejects_names_that_differ_in_case(spark):
    lines = feed_table(spark, {"a": _feed([("userid", "1"), ("City", "x"), ("city", "y")])})
    with pytest.raises(ValueError, match="City, city"):
        feed_jobs.records_to_table_from(feed_jobs.keyed_records(lines), _landed(spark, "a"), None, "t_case")


def test_update_rejects_a_name_that_differs_in_case_from_an_earlier_one(spark):
    lines = feed_table(spark, {"a": _feed([("userid", "1"), ("city", "x")]), "b": _feed([("userid", "2"), ("City", "y")])})
    files = _landed(spark, "a", "b")
    feed_jobs.records_to_table_from(feed_jobs.keyed_records(lines.where("feed_file = 'a'")), files, None, "t_case_update")
    with pytest.raises(ValueError, match="City, city"):
        feed_jobs.upsert_snapshot(spark, lines, files, files.agg(F.max("landed_at")).first()[0], "t_case_update")


def test_name_shapes(spark):
    names = {
        "Ada McRay": "Aa AaAa",
        "ada RAY ": "a A",
        "Ada R. Lo": "Aa A. Aa",
        "Émile   Émile": "Aa Aa",
        "李 42٣": "a 9",
        "  ": "",
    }
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", name_shape("name")).collect()
    assert dict(map(tuple, rows)) == names
