"""Physical plans: no Python in the hot path, pruning and pushdown reach the scan."""

import os
import re

from feedweave.operators import records as rec
from feedweave.plans import feed_jobs, like_jobs, name_jobs, profile_jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in [
        feed_jobs.feed_parse(spark, folder),
        feed_jobs.widen_records(spark, folder),
        profile_jobs.hist_friends_by_gender(spark, folder),
        name_jobs.graph_edges(spark, folder),
        like_jobs.like_enrich(spark, folder),
    ]:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_widen_adds_no_shuffle(spark, data_dir):
    records = spark.read.parquet(os.path.join(data_dir, "sf0.001", "profile_feed.parquet"))
    parsed = rec.feed_records(records).checkpoint()
    assert "Exchange" not in plan_of(rec.widen(parsed))


def test_feed_lines_are_shuffled_once(spark, data_dir):
    """Records are put together where their markers were found."""
    plan = plan_of(feed_jobs.feed_parse(spark, os.path.join(data_dir, "sf0.001")))
    assert not re.search(r"hashpartitioning\([^)]*record_start", plan)


def test_written_records_are_parsed_once(spark, data_dir):
    rows = feed_jobs.feed_write(spark, os.path.join(data_dir, "sf0.001"))
    assert "Exchange" not in plan_of(rows)


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = profile_jobs.global_max_lexical(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<line:string>" in plan


def test_feed_filter_pushed_to_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines = spark.read.parquet(os.path.join(folder, "profile_feed.parquet")).where("feed_file IN ('x', 'y')")
    assert "PushedFilters: [In(feed_file, [x,y])" in plan_of(rec.feed_records(lines))
