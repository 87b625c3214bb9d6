"""Queries without reference SQL: round trips, brute force and error bounds on landed tables."""

import os
from collections import Counter

import duckdb
import pytest

from feedweave.operators import records as rec
from feedweave.plans import feed_jobs, like_jobs, name_jobs, profile_jobs, stream_jobs
from sqlcheck import spark_rows, sql_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_record_store_round_trip(spark, folder):
    stored = feed_jobs.feed_load_job(spark, folder)
    direct = feed_jobs.keyed_records(spark.read.parquet(f"{folder}/profile_feed.parquet"))
    assert stored.schema.simpleString() == "struct<feed_file:string,first_line:int,key:string,attrs:array<struct<name:string,value:string>>>"
    assert spark_rows(stored) == spark_rows(direct)


def test_feed_parse_matches_sql(spark, folder):
    got = Counter((r["feed_file"], r["first_line"], tuple((a["name"], a["value"]) for a in r["attrs"])) for r in feed_jobs.feed_parse(spark, folder).collect())
    _, want = sql_rows(folder, feed_jobs.FEED_PARSE_SQL.replace("{'name': a.name, 'value': a.value}", "[a.name, a.value]"))
    assert got == Counter((f, l, tuple(tuple(p) for p in attrs)) for f, l, attrs in want)


def test_feed_write_reads_back(spark, folder):
    rows = feed_jobs.feed_write(spark, folder)
    blocks = {}
    for r in rows.collect():
        blocks.setdefault((r["feed_file"], r["first_line"]), []).append((r["pos"], r["line"]))
    lines = [
        (f"{f}#{l}", i, line)
        for (f, l), ls in blocks.items()
        for i, (_, line) in enumerate(sorted(ls), start=1)
    ]
    back = rec.feed_records(spark.createDataFrame(lines, "feed_file string, line_no int, line string"))
    original = rec.feed_records(spark.read.parquet(f"{folder}/profile_feed.parquet"))
    key = lambda r: tuple((a["name"], a["value"]) for a in r["attrs"])
    assert Counter(map(key, back.collect())) == Counter(map(key, original.collect()))


def test_export_to_feed_reads_back(spark, folder):
    rows = profile_jobs.export_to_feed(spark, folder).collect()
    lines = [(f"{r['export_file']}#{r['line_no']}", r["pos"] + 1, r["line"]) for r in rows]
    back = rec.feed_records(spark.createDataFrame(lines, "feed_file string, line_no int, line string"))
    got = {r["feed_file"]: [(a["name"], a["value"]) for a in r["attrs"]] for r in back.collect()}
    export = duckdb.sql(f"SELECT export_file, line_no, line FROM '{folder}/profile_export.parquet'").fetchall()
    names = ["userid", "age", "dob_day", "dob_year", "dob_month", "gender", "tenure", "friend_count", "friendships_initiated",
             "likes", "likes_received", "mobile_likes", "mobile_likes_received", "www_likes", "www_likes_received", "user_name"]
    want = {}
    for f, n, line in export:
        line = line[:-1] if line.endswith("\r") else line
        attrs = [(names[i], v) for i, v in enumerate(line.split("\t")[:16]) if v != ""]
        if attrs:
            want[f"{f}#{n}"] = attrs
    assert got == want


def test_sample_feed_is_first_49_lines(spark, folder):
    rows = profile_jobs.sample_feed(spark, folder).collect()
    first = duckdb.sql(f"SELECT export_file, line_no FROM '{folder}/profile_export.parquet' ORDER BY 1, 2 LIMIT 49").fetchall()
    assert {(r["export_file"], r["line_no"]) for r in rows} <= set(first)
    assert len({(r["export_file"], r["line_no"]) for r in rows if r["pos"] == 0}) == sum(
        1 for f, n in first
    ) - duckdb.sql(
        f"SELECT count(*) FROM (SELECT * FROM '{folder}/profile_export.parquet' ORDER BY export_file, line_no LIMIT 49) WHERE line IN ('', chr(13))"
    ).fetchall()[0][0]


def test_rows_to_attrs_matches_typed(spark, folder):
    typed = {(r["export_file"], r["line_no"]): r for r in profile_jobs.typed_profile_load(spark, folder).collect()}
    for r in profile_jobs.rows_to_attrs(spark, folder).collect():
        t = typed[(r["export_file"], r["line_no"])]
        want = [(n, str(t[n])) for n in t.__fields__[2:] if t[n] is not None]
        assert [(a["name"], a["value"]) for a in r["attrs"]] == want


def test_widen_matches_brute_force(spark, folder):
    records = feed_jobs.feed_parse(spark, folder).collect()
    wide = {(r["feed_file"], r["first_line"]): r for r in feed_jobs.widen_records(spark, folder).collect()}
    known = dict(rec.ATTRIBUTE_COLUMNS)
    for r in records:
        joined = {}
        for a in r["attrs"]:
            joined.setdefault(a["name"], []).append(a["value"])
        w = wide[(r["feed_file"], r["first_line"])]
        for name, col in rec.ATTRIBUTE_COLUMNS:
            assert w[col] == ",".join(joined.get(name, []))
        assert w["extra"] == {n: ",".join(v) for n, v in joined.items() if n not in known}


def test_nonempty_key_rows(spark, folder):
    got = {(r["feed_file"], r["first_line"]) for r in feed_jobs.filter_nonempty_key(spark, folder).collect()}
    wide = feed_jobs.widen_records(spark, folder).collect()
    assert got == {(r["feed_file"], r["first_line"]) for r in wide if r["userid"] != ""}


def snapshot_by_sql(folder):
    sql = feed_jobs.FEED_ATTRS_SQL + """
    , o AS (SELECT r.key, arg_max(r.rs, (f.landed_at, r.feed_file, r.first_line)) AS rs,
                   arg_max(r.feed_file, (f.landed_at, r.feed_file, r.first_line)) AS feed_file
            FROM r LEFT JOIN feed_files f ON f.file_name = r.feed_file WHERE r.key IS NOT NULL GROUP BY r.key)
    SELECT o.key, a.name, string_agg(a.value, ',' ORDER BY a.line_no) AS v
    FROM o JOIN a USING (feed_file, rs) GROUP BY o.key, a.name
    """
    _, rows = sql_rows(folder, sql)
    out = {}
    for (key, name, value), _n in rows.items():
        out.setdefault(key, {})[name] = value
    return out


def snapshot_dict(rows):
    out = {}
    for r in rows:
        d = {n: r[c] for n, c in rec.ATTRIBUTE_COLUMNS if r[c] != ""}
        d.update(r["extra"])
        out[r["key"]] = d
    return out


def test_snapshot_jobs_agree_with_brute_force(spark, folder):
    want = snapshot_by_sql(folder)
    assert snapshot_dict(feed_jobs.feed_to_table(spark, folder).collect()) == want
    assert snapshot_dict(feed_jobs.records_to_table(spark, folder).collect()) == want
    assert snapshot_dict(feed_jobs.snapshot_load(spark, folder).collect()) == want
    assert snapshot_dict(feed_jobs.incremental_snapshot_upsert(spark, folder).collect()) == want


def test_pipe_table_equals_wide_rows(spark, folder):
    staged = feed_jobs.pipe_table_scan(spark, folder)
    keyed = feed_jobs.keyed_records(spark.read.parquet(f"{folder}/profile_feed.parquet"))
    wide = rec.widen(keyed, keep=[])
    norm = lambda r: tuple(r[c] for c in rec.WIDE_COLUMNS) + (tuple(sorted(r["extra"].items())),)
    assert Counter(map(norm, staged.collect())) == Counter(map(norm, wide.collect()))


def test_single_file_export_lines(spark, folder):
    rows = feed_jobs.single_file_export(spark, folder).collect()
    headers = [r["line"] for r in rows if r["is_header"]]
    names = [r["name"] for r in feed_jobs.discover_columns(spark, folder).orderBy("position").collect()]
    assert headers == ["|".join(names)]
    pipe = feed_jobs.pipe_write(spark, folder)
    assert Counter(r["line"] for r in rows if not r["is_header"]) == Counter(r["line"] for r in pipe.collect())


def test_token_prefixes_and_edges(spark, folder):
    for r in name_jobs.token_prefixes(spark, folder).collect():
        tokens = r["pattern"].split(" ")
        assert r["prefixes"] == [" ".join(tokens[: j + 1]) for j in range(len(tokens))]
    edges = spark_rows(name_jobs.graph_edges(spark, folder))
    _, want = sql_rows(folder, name_jobs.GRAPH_EDGES_SQL)
    assert edges == want


def test_quantiles_within_rank_error(spark, folder):
    values = sorted(r[0] for r in duckdb.sql(f"WITH typed AS ({profile_jobs.TYPED_PROFILES_SQL.replace('FROM profile_export', f'FROM read_parquet(\'{folder}/profile_export.parquet\')')}) SELECT friend_count FROM typed WHERE friend_count IS NOT NULL").fetchall())
    n = len(values)
    for r in profile_jobs.friend_count_quantiles(spark, folder).collect():
        below = sum(1 for v in values if v < r["value"])
        at_most = sum(1 for v in values if v <= r["value"])
        assert below - 0.01 * n <= r["q"] * n <= at_most + 0.01 * n


def test_distinct_names_within_five_percent(spark, folder):
    exact = duckdb.sql(f"WITH typed AS ({profile_jobs.TYPED_PROFILES_SQL.replace('FROM profile_export', f'FROM read_parquet(\'{folder}/profile_export.parquet\')')}) SELECT count(DISTINCT user_name) FROM typed").fetchall()[0][0]
    est = profile_jobs.approx_distinct_names(spark, folder).first()["names"]
    assert abs(est - exact) <= 0.05 * exact


def test_top_names_bounds(spark, folder):
    _, counts = sql_rows(folder, name_jobs.NAME_FREQUENCY_SQL)
    true = {v: n for (v, n, _p) in counts}
    total = sum(true.values())
    got = profile_top = name_jobs.approx_top_names(spark, folder).orderBy("rank").collect()
    assert len(got) == min(20, len(true))
    for r in got:
        assert abs(r["est"] - true[r["value"]]) <= 0.001 * total
    twentieth = sorted(true.values(), reverse=True)[min(20, len(true)) - 1]
    must = {v for v, c in true.items() if c > twentieth + 0.002 * total}
    assert must <= {r["value"] for r in profile_top}


def test_likers_per_owner_exact(spark, folder):
    got = spark_rows(like_jobs.approx_distinct_likers_per_owner(spark, folder))
    _, want = sql_rows(folder, f"WITH p AS ({like_jobs.LIKE_PARSE_SQL}) SELECT owner, CAST(count(DISTINCT actor) AS DOUBLE) FROM p GROUP BY owner")
    assert got == want


def test_stream_lines_are_the_table(spark, folder):
    assert spark_rows(stream_jobs.stream_lines(spark, folder)) == sql_rows(folder, like_jobs.STREAM_LINES_SQL)[1]


def test_stream_report_and_sink(spark, folder):
    counts = {(r["batch_start"], r["pair"]): (r["n"], r["total"]) for r in like_jobs.batch_counts(spark, folder).collect()}
    report = stream_jobs.stream_report(spark, folder).collect()
    by_batch = {}
    for r in report:
        by_batch.setdefault(r["batch_start"], []).append((r["seq"], r["text"]))
    totals_so_far = {}
    for batch in sorted({b for b, _ in counts}):
        pairs = sorted(p for b, p in counts if b == batch)
        for p in pairs:
            totals_so_far[p] = counts[(batch, p)][1]
        summary = "Summery: " + " ".join(f"{p} is {totals_so_far[p]}" for p in sorted(totals_so_far))
        want = []
        for p in pairs:
            want += [f"Event: {p} => {counts[(batch, p)][0]}", summary, ""]
        assert [t for _, t in sorted(by_batch[batch])] == want
    assert len(by_batch) == len({b for b, _ in counts})
    sink = spark_rows(stream_jobs.stream_report_sink(spark, folder))
    assert set(sink) == set(spark_rows(stream_jobs.stream_report(spark, folder)))
