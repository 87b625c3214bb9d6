"""Typed profile rows, checks, filters, maxima and histograms."""

import os

import pytest
from pyspark.sql import functions as F

from feedweave.functions.text import decimal_number
from feedweave.operators import histogram as hist
from feedweave.operators import profiles as prof


def export_of(spark, lines):
    return spark.createDataFrame(
        [("e.tsv", i, line) for i, line in enumerate(lines, start=1)], "export_file string, line_no int, line string"
    )


# Made-up export lines: a clean one, CRLF, NA values, a comma in a number,
# 15 and 17 fields, an empty line.
LINES = [
    "1\t14\t19\t1999\t11\tmale\t266\t0\t1\t0\t7\t0\t0\t0\t0\tAda Ray",
    "2\t20\t1\t2000\t1\tfemale\tNA\t1,234\t1\t0\t7\t0\t0\t0\t0\tBo Lin \r",
    "3\t30\t2\t2001\t2\tNA\t5\t150\t2\t0\t3\t0\t0\t0\t0\tCy",
    "4\t40\t3\t2002\t3\tmale\t5\t101\t1\t0\t3\t0\t0\t0\t0",
    "5\t50\t4\t2003\t4\tMale\t5\t100\t1\t0\t3\t0\t0\t0\t0\tDee\textra",
    "",
]


def test_typed_fields(spark):
    rows = {r["line_no"]: r for r in prof.typed_profiles(export_of(spark, LINES)).collect()}
    assert rows[1]["userid"] == 1 and rows[1]["user_name"] == "Ada Ray"
    assert rows[2]["friend_count"] is None and rows[2]["tenure"] is None
    assert rows[2]["user_name"] == "Bo Lin "
    assert rows[3]["gender"] is None
    assert rows[4]["user_name"] is None and rows[4]["www_likes_received"] == 0
    assert rows[5]["user_name"] == "Dee"
    assert rows[6]["userid"] is None and rows[6]["gender"] is None


def test_export_problems(spark):
    got = {r["line_no"]: r["reason"] for r in prof.export_problems(export_of(spark, LINES)).collect()}
    assert got == {2: "bad_number", 4: "field_count", 5: "field_count", 6: "empty_line"}


def test_filters(spark):
    t = prof.typed_profiles(export_of(spark, LINES))
    assert sorted(r["line_no"] for r in prof.above(t, "friend_count", 100).collect()) == [3, 4]
    assert [r["line_no"] for r in prof.above(t, "friend_count", 100, equals={"gender": "male"}).collect()] == [4]
    assert sorted(r["line_no"] for r in prof.known(t, "gender").collect()) == [1, 2, 4, 5]


def test_text_threshold_never_raises(spark):
    df = spark.createDataFrame([("100",), ("101",), ("100.5",), ("",), ("NA",), (None,)], "v string")
    got = sorted(r["v"] for r in df.where(decimal_number("v") > 100).collect())
    assert got == ["100.5", "101"]


def test_counts_by_gender(spark):
    t = prof.typed_profiles(export_of(spark, LINES))
    got = {r["gender"]: r["n"] for r in prof.count_by_gender_where(t, F.col("friendships_initiated") == 1).collect()}
    assert got == {"male": 2, "female": 1}


def test_rows_at_max_keep_ties(spark):
    df = spark.createDataFrame([("999",), ("1000",), ("1000",), (None,)], "v string")
    numeric = df.withColumn("n", F.col("v").cast("int"))
    assert [r["v"] for r in prof.rows_at_max(numeric, "n").collect()] == ["1000", "1000"]
    assert [r["v"] for r in prof.rows_at_max(df, "v").collect()] == ["999"]
    assert prof.rows_at_max(numeric.where("false"), "n").count() == 0


def test_fixed_width_bins(spark):
    df = spark.createDataFrame([(0,), (24,), (25,), (999,), (1000,), (1001,), (None,)], "x int")
    rows = {r["bin"]: (r["lo"], r["hi"], r["n"]) for r in hist.fixed_width(df, "x", 25, 0, 1000).collect()}
    assert len(rows) == 40
    assert rows[0] == (0, 25, 2) and rows[1] == (25, 50, 1) and rows[39] == (975, 1000, 2)
    assert sum(n for _, _, n in rows.values()) == 5


def test_bins_per_group(spark):
    df = spark.createDataFrame([("a", 5), ("b", 2000), (None, 5)], "g string, x int")
    rows = hist.fixed_width(df.where("g is not null"), "x", 25, 0, 1000, by=["g"]).collect()
    assert len(rows) == 80
    assert sum(r["n"] for r in rows if r["g"] == "b") == 0


def test_equal_bins(spark):
    const = spark.createDataFrame([(7,), (7,), (7,)], "x int")
    assert [tuple(r) for r in hist.equal_bins(const, "x").collect()] == [(0, 7.0, 7.0, 3)]
    assert hist.equal_bins(const.where("false"), "x").count() == 0
    days = spark.createDataFrame([(d,) for d in range(1, 32)], "x int")
    rows = hist.equal_bins(days, "x", 30).collect()
    assert len(rows) == 30 and sum(r["n"] for r in rows) == 31
    assert [r["n"] for r in rows if r["bin"] == 29] == [2]


def test_quantiles_within_rank_error(spark):
    values = [i * i % 997 for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = prof.quantiles(df, "x", [0.01, 0.5, 0.99]).collect()
    s = sorted(values)
    for r in got:
        below = sum(1 for v in s if v < r["value"])
        at_most = sum(1 for v in s if v <= r["value"])
        target = r["q"] * len(s)
        assert below - 0.01 * len(s) <= target <= at_most + 0.01 * len(s)


def test_summaries(spark):
    t = prof.typed_profiles(export_of(spark, LINES))
    got = {r["gender"]: (r["users"], r["total"]) for r in prof.summarize_by(t, "gender", "likes_received").collect()}
    assert got == {"male": (2, 10), "female": (1, 7), "Male": (1, 3)}


def test_export_files_with_any_line_end(spark, scratch):
    from feedweave.sources.export_text import read_export_files

    # Made-up export files: CR-only, CRLF and LF line ends.
    body = ["1\t14\t19\t1999\t11\tmale\t266\t0\t1\t0\t7\t0\t0\t0\t0\tAda Ray", "2\t20\t1\t2000\t1\tfemale\t5\t3\t1\t0\t7\t0\t0\t0\t0\tBo"]
    for name, end in [("cr.tsv", "\r"), ("crlf.tsv", "\r\n"), ("lf.tsv", "\n")]:
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(end.join(body))
    rows = prof.typed_profiles(read_export_files(spark, scratch)).collect()
    assert sorted((os.path.basename(r["export_file"]), r["line_no"], r["user_name"]) for r in rows) == sorted(
        (n, i, u) for n in ["cr.tsv", "crlf.tsv", "lf.tsv"] for i, u in [(1, "Ada Ray"), (2, "Bo")]
    )


def test_equal_bins_on_large_values(spark):
    df = spark.createDataFrame([(-2_000_000_000,), (0,), (2_000_000_000,)], "x int")
    rows = {r["bin"]: r["n"] for r in hist.equal_bins(df, "x", 30).collect()}
    assert rows[0] == 1 and rows[15] == 1 and rows[29] == 1 and sum(rows.values()) == 3


def test_export_to_feed_rejects_only_cr_and_lf(spark):
    from feedweave.plans.profile_jobs import export_feed_rows

    # Made-up export lines: a name with a Unicode line separator is kept, one with a bare CR is an error.
    ok = export_of(spark, ["1\t2\t3\t4\t5\tmale\t6\t7\t8\t9\t10\t11\t12\t13\t14\tAda\u2028Ray"])
    lines = [r["line"] for r in export_feed_rows(ok).collect()]
    assert "user_name||Ada\u2028Ray|L|" in lines
    bad = export_of(spark, ["1\t2\t3\t4\t5\tmale\t6\t7\t8\t9\t10\t11\t12\t13\t14\tAda\rRay"])
    with pytest.raises(Exception):
        export_feed_rows(bad).collect()
