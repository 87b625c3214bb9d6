"""Feed lines to records, keys, wide rows and snapshots."""

import datetime as dt
import os

import pytest

from feed_lines import feed_table
from feedweave.operators import records as rec
from feedweave.operators import snapshot as snap
from feedweave.plans import feed_jobs
from feedweave.sources.feed_text import feed_rows, read_feed_lines, write_feed

# A small made-up feed with doubled markers, junk, an empty value, a value with
# pipes that ends in '|R|', a keyless record and an unterminated last record.
EDGE_FEED = "\n".join(
    [
        "|R||L|",
        "id||1|L|",
        "tag||b|L|",
        "tag||a|L|",
        "tag||b|L|",
        "|R||L|",
        "|R||L|",
        "id||2|L|",
        "note|||L|",
        "not an attribute",
        "first-name||x||y|R||L|",
        "|R||L|",
        "tag||orphan|L|",
        "|R||L|",
        "id||1|L|",
        "note||later|L|",
    ]
)


def attrs_of(df):
    return {(r["feed_file"], r["first_line"]): [(a["name"], a["value"]) for a in r["attrs"]] for r in df.collect()}


EXPECTED = {
    ("f1", 2): [("id", "1"), ("tag", "b"), ("tag", "a"), ("tag", "b")],
    ("f1", 8): [("id", "2"), ("first-name", "x||y|R|")],
    ("f1", 13): [("tag", "orphan")],
    ("f1", 15): [("id", "1"), ("note", "later")],
}


def test_records_from_edge_feed(spark):
    lines = feed_table(spark, {"f1": EDGE_FEED})
    assert attrs_of(rec.feed_records(lines)) == EXPECTED


@pytest.mark.parametrize("bucket", [1, 2, 3, 5, 7, 100])
def test_records_do_not_depend_on_bucket_size(spark, bucket):
    lines = feed_table(spark, {"f1": EDGE_FEED, "f2": EDGE_FEED.replace("id||", "userid||")})
    base = attrs_of(rec.feed_records(lines))
    assert attrs_of(rec.feed_records(lines, bucket_lines=bucket)) == base
    scanned = rec.feed_scan(lines, bucket_lines=bucket).collect()
    assert len(scanned) == 8


def test_crlf_lines_parse_like_lf(spark):
    crlf = "\n".join(line + "\r" for line in EDGE_FEED.split("\n"))
    assert attrs_of(rec.feed_records(feed_table(spark, {"f1": crlf}))) == EXPECTED


def test_scan_keeps_junk_lines(spark):
    rows = {r["first_line"]: r["lines"] for r in rec.feed_scan(feed_table(spark, {"f1": EDGE_FEED})).collect()}
    assert rows[8] == ["id||2|L|", "note|||L|", "not an attribute", "first-name||x||y|R||L|"]


def test_file_without_markers_is_one_record(spark):
    lines = feed_table(spark, {"solo": "a||1|L|\nb||2|L|"})
    assert attrs_of(rec.feed_records(lines)) == {("solo", 1): [("a", "1"), ("b", "2")]}


def test_keys_and_keyless(spark):
    keyed = rec.with_key(rec.feed_records(feed_table(spark, {"f1": EDGE_FEED})), "id")
    keys = {r["first_line"]: r["key"] for r in keyed.collect()}
    assert keys == {2: "1", 8: "2", 13: None, 15: "1"}
    assert rec.drop_keyless(keyed).count() == 3


def test_first_key_wins(spark):
    lines = feed_table(spark, {"f": "|R||L|\nuserid||7|L|\nuserid||8|L|"})
    assert rec.with_key(rec.feed_records(lines)).first()["key"] == "7"


def test_collapse_and_widen(spark):
    records = rec.feed_records(feed_table(spark, {"f1": EDGE_FEED}))
    collapsed = {(r["first_line"], r["name"]): (r["name_pos"], r["value"]) for r in rec.collapse_multivalues(records).collect()}
    assert collapsed[(2, "tag")] == (1, "b,a,b")
    wide = {r["first_line"]: r for r in rec.widen(records).collect()}
    assert wide[2]["tag"] == "b,a,b" and wide[2]["userid"] == ""
    assert wide[8]["first_name"] == "x||y|R|"
    assert wide[2]["extra"] == {"id": "1"}
    assert wide[15]["extra"] == {"id": "1", "note": "later"}


def test_case_clash_is_an_error(spark):
    lines = feed_table(spark, {"f": "|R||L|\nuserid||1|L|\nCity||a|L|\ncity||b|L|"})
    files = spark.createDataFrame([("f", dt.datetime(2026, 3, 2))], "file_name string, landed_at timestamp")
    with pytest.raises(ValueError):
        rec.discover_columns(feed_jobs.keyed_records(lines), files)


def test_write_then_read_round_trip(spark, scratch):
    records = rec.feed_records(feed_table(spark, {"f1": EDGE_FEED}))
    write_feed(records, f"{scratch}/feed")
    back = rec.feed_records(read_feed_lines(spark, f"{scratch}/feed"))
    assert sorted(attrs_of(back).values()) == sorted(EXPECTED.values())


def test_feed_rows_fail_on_line_breaks(spark):
    # A made-up record whose value holds a line separator cannot be written.
    bad = spark.createDataFrame([("f", 1, [("a", "x\u2028y")])], "feed_file string, first_line int, attrs array<struct<name:string,value:string>>")
    with pytest.raises(Exception):
        feed_rows(bad, ["feed_file", "first_line"]).collect()


def test_snapshot_keeps_last_record_whole(spark):
    lines = feed_table(spark, {"early": "|R||L|\nuserid||1|L|\ncity||A|L|", "late": "|R||L|\nuserid||1|L|\nage||5|L|"})
    files = spark.createDataFrame(
        # The later file name lands first, so landing order decides.
        [("early", dt.datetime(2026, 3, 3)), ("late", dt.datetime(2026, 3, 2))], "file_name string, landed_at timestamp"
    )
    rows = feed_jobs.records_to_table_from(feed_jobs.keyed_records(lines), files, None, "t_snapshot").collect()
    assert len(rows) == 1
    assert rows[0]["city"] == "A" and rows[0]["age"] == ""


def test_snapshot_reload_is_idempotent(spark):
    lines = feed_table(spark, {"f1": EDGE_FEED.replace("id||", "userid||")})
    files = spark.createDataFrame([("f1", dt.datetime(2026, 3, 2))], "file_name string, landed_at timestamp")
    records = feed_jobs.keyed_records(lines)
    first = sorted(map(tuple, feed_jobs.records_to_table_from(records, files, None, "t_idem").collect()))
    second = sorted(map(tuple, feed_jobs.records_to_table_from(records, files, None, "t_idem").collect()))
    assert first == second and len(first) == 2


def test_empty_key_fails(spark):
    lines = feed_table(spark, {"f": "|R||L|\nname||x|L|"})
    files = spark.createDataFrame([("f", dt.datetime(2026, 3, 2))], "file_name string, landed_at timestamp")
    with pytest.raises(ValueError):
        feed_jobs.feed_to_table_from(lines, files, "userid", None, "t_never")
    assert not spark.catalog.tableExists("t_never")


def test_export_round_trips_through_staging(spark, scratch):
    # Made-up values with pipes, quotes, commas and spaces.
    text = "|R||L|\nuserid||1|L|\ncity|| a|b \"q\" |L|\ntag||x,y|L|\n|R||L|\nuserid||2|L|\nodd-name||v|L|"
    lines = feed_table(spark, {"f": text})
    files = spark.createDataFrame([("f", dt.datetime(2026, 3, 2))], "file_name string, landed_at timestamp")
    records = feed_jobs.keyed_records(lines)
    feed_jobs.records_to_table_from(records, files, f"{scratch}/export", None)
    staged = feed_jobs.staging_rows(feed_jobs.read_pipe_table(spark, f"{scratch}/export"))
    widened = rec.widen(records, keep=[]).drop("extra")
    key = lambda r: tuple(r[c] for c in rec.WIDE_COLUMNS)
    assert sorted(map(key, staged.collect())) == sorted(map(key, widened.collect()))
    extras = {r["userid"]: r["extra"] for r in staged.collect()}
    assert extras == {"1": {}, "2": {"odd-name": "v"}}
    exported = feed_jobs.read_export_lines(spark, f"{scratch}/export").collect()
    assert [r["is_header"] for r in exported].count(True) == 1
    assert exported[0]["line"] == "userid|city|tag|odd-name"


def test_quarantine_reasons(spark):
    lines = feed_table(spark, {"f": "|R||L|\n\n \t\nnote|||L|\n|R||L| trailing\nok||1|L|"})
    got = {r["line_no"]: r["reason"] for r in rec.quarantine_lines(lines).collect()}
    assert got == {2: "blank", 3: "blank", 4: "empty_value", 5: "bad_line"}


def test_coverage_counts(spark):
    got = {r["name"]: (r["records"], r["repeated"], r["occurrences"]) for r in rec.attribute_coverage(rec.feed_records(feed_table(spark, {"f1": EDGE_FEED}))).collect()}
    assert got["tag"] == (2, 1, 4) and got["id"] == (3, 0, 3)


def test_merge_snapshot_is_idempotent(spark):
    lines = feed_table(spark, {"f": EDGE_FEED.replace("id||", "userid||")})
    files = spark.createDataFrame([("f", dt.datetime(2026, 3, 2))], "file_name string, landed_at timestamp")
    rows = snap.snapshot_rows(feed_jobs.wide_keyed(feed_jobs.keyed_records(lines), files))
    once = sorted(map(tuple, snap.merge_snapshot(rows, rows).drop("extra").collect()))
    assert once == sorted(map(tuple, rows.drop("extra").collect()))


def test_single_file_export_replaces_destination(spark, scratch):
    from feedweave.sources.delimited import export_single

    dest = f"{scratch}/export"
    first = spark.createDataFrame([("a|b",), ("c",)], "line string")
    export_single(first, "h", dest)
    export_single(spark.createDataFrame([("z",)], "line string"), "h2", dest)
    files = [f for f in os.listdir(dest) if not f.startswith(".")]
    assert len(files) == 1
    with open(os.path.join(dest, files[0])) as f:
        assert f.read() == "h2\nz\n"


def test_incremental_upsert_equals_rebuild_and_is_idempotent(spark):
    # Made-up feed files: 'c' lands last although exported first, 'b' adds a new name.
    texts = {
        "a": "|R||L|\nuserid||1|L|\ncity||Oslo|L|\n|R||L|\nuserid||2|L|\ncity||Rome|L|",
        "b": "|R||L|\nuserid||1|L|\ncity||Lima|L|\nnickname||Al|L|",
        "c": "|R||L|\nuserid||3|L|\ncity||Kiev|L|\n|R||L|\nuserid||2|L|\nage||40|L|",
    }
    lines = feed_table(spark, texts)
    files = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 2)), ("b", dt.datetime(2026, 3, 4)), ("c", dt.datetime(2026, 3, 5))],
        "file_name string, landed_at timestamp",
    )
    cutoff = dt.datetime(2026, 3, 3)
    table = "t_incremental"
    base = feed_jobs.keyed_records(lines.where("feed_file = 'a'"))
    from feedweave.sources.catalog import replace_table

    replace_table(snap.snapshot_rows(feed_jobs.wide_keyed(base, files.where("file_name = 'a'"))), table)
    spark.sql(f"DROP TABLE IF EXISTS {table}_applied_files")
    once = feed_jobs.upsert_snapshot(spark, lines, files, cutoff, table)
    full = feed_jobs.records_to_table_from(feed_jobs.keyed_records(lines), files, None, "t_full")
    norm = lambda df: sorted((r["key"], r["city"], r["age"], tuple(sorted(r["extra"].items()))) for r in df.collect())
    assert norm(once) == norm(full)
    assert norm(once) == [("1", "Lima", "", (("nickname", "Al"),)), ("2", "", "40", ()), ("3", "Kiev", "", ())]
    applied = sorted(r["file_name"] for r in spark.table(f"{table}_applied_files").collect())
    assert applied == ["b", "c"]
    again = feed_jobs.upsert_snapshot(spark, lines, files, cutoff, table)
    assert norm(again) == norm(full)


def test_parse_attrs_of_scanned_lines(spark):
    lines = feed_table(spark, {"f1": EDGE_FEED})
    scanned = rec.feed_scan(lines).select("feed_file", "first_line", rec.parse_attrs("lines").alias("attrs"))
    assert attrs_of(scanned) == EXPECTED


def test_raw_feed_files_do_not_depend_on_split_size(spark, scratch):
    # Made-up feed text with CRLF lines, multi-byte values and a value ending in '|R|'.
    records = [
        [("userid", str(i)), ("city", "Zürich ✓" if i % 3 else "x||y|R|"), ("tag", f"t{i % 4}")] for i in range(60)
    ]
    text = "".join("|R||L|\r\n" + "".join(f"{n}||{v}|L|\r\n" for n, v in r) for r in records)
    os.makedirs(f"{scratch}/feed")
    with open(f"{scratch}/feed/part.feed", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    want = sorted(tuple(r) for r in records)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ["100", "1000", "128MB"]:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = rec.feed_records(read_feed_lines(spark, f"{scratch}/feed")).collect()
            assert sorted(tuple((a["name"], a["value"]) for a in r["attrs"]) for r in got) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_incremental_load_filters_the_scan_by_file(spark, scratch, monkeypatch):
    feed_table(spark, {"a": "|R||L|\nuserid||1|L|", "b": "|R||L|\nuserid||2|L|"}).write.parquet(f"{scratch}/feed")
    lines, files = spark.read.parquet(f"{scratch}/feed"), spark.createDataFrame([("b",)], "file_name string")
    found = feed_jobs._lines_of(lines, files)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "feed_file" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    monkeypatch.setattr(feed_jobs, "FILTERED_FILES", 0)
    joined = feed_jobs._lines_of(lines, files)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, joined.collect())) and {r["feed_file"] for r in found.collect()} == {"b"}


@pytest.mark.parametrize("bucket", [1, 2, 3, 1 << 18])
def test_unnumbered_and_repeated_lines(spark, bucket):
    """Lines without a number belong to what stands before the first marker; a repeated line counts twice."""
    lines = [(1, "a||1|L|"), (None, "c||3|L|"), (2, "|R||L|"), (3, "b||2|L|"), (3, "b||2|L|"), (None, "|R||L|"), (7, "d||4|L|"), (8, None), (9, "|R||L|"), (12, "e||5|L|")]
    table = spark.createDataFrame([("f", n, x) for n, x in lines], "feed_file string, line_no int, line string")
    got = {r["first_line"]: "".join(a["name"] for a in r["attrs"]) for r in rec.feed_records(table, bucket_lines=bucket).collect()}
    assert got == {1: "ca", 3: "bbd", 12: "e"}
