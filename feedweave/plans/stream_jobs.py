"""Stream jobs over the landed like log, run until the input is consumed.

Each ``(spark, folder)`` function streams ``like_log`` of ``folder`` with an
``availableNow`` trigger (everything landed so far, then stop), and returns
what the stream wrote. On a live landing folder the same jobs run with
one-second processing-time triggers instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweave.operators.likes import returns
from feedweave.session import run_dir
from feedweave.sources.tables import read_table
from feedweave.streaming import like_stream as ls

UNTIL_CONSUMED = {"availableNow": True}


def _source(spark: SparkSession, folder: str) -> DataFrame:
    return ls.table_source(spark, folder, "like_log")


def _handles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "handle_profiles")


def run_pair_counts(spark: SparkSession, folder: str) -> str:
    base = run_dir(spark, "like_stream")
    ls.run_to_end(ls.start_like_counts(
        _source(spark, folder), _handles(spark, folder), f"{base}/out", f"{base}/checkpoint", trigger=UNTIL_CONSUMED
    ))
    return f"{base}/out"


def _send(spark: SparkSession, out: str) -> ls.FileEndpoint:
    endpoint = ls.FileEndpoint(f"{out}/endpoint")
    ls.send_reports(spark, out, endpoint)
    return endpoint


def like_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second pair counts with running totals; the reports are sent as well."""
    out = run_pair_counts(spark, folder)
    _send(spark, out)
    return ls.final_counts(spark, out)


def stream_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ls.final_counts(spark, run_pair_counts(spark, folder)).select("batch_start", "pair", "n")


def stream_report(spark: SparkSession, folder: str) -> DataFrame:
    return ls.final_reports(spark, run_pair_counts(spark, folder))


def stream_report_sink(spark: SparkSession, folder: str) -> DataFrame:
    return _send(spark, run_pair_counts(spark, folder)).read(spark)


def stream_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "running_totals")
    q = ls.start_running_totals(
        _source(spark, folder), _handles(spark, folder), f"{base}/out", f"{base}/checkpoint", UNTIL_CONSUMED
    )
    ls.run_to_end(q)
    return ls.latest_totals(spark, f"{base}/out")


def like_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "like_rejects")
    q = ls.start_rejects(_source(spark, folder), _handles(spark, folder), f"{base}/out", f"{base}/checkpoint", UNTIL_CONSUMED)
    ls.run_to_end(q)
    return spark.read.parquet(f"{base}/out").select("seq_no", "line", "reason")


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "like_lines")
    q = ls.start_copy(_source(spark, folder), f"{base}/out", f"{base}/checkpoint", UNTIL_CONSUMED)
    ls.run_to_end(q)
    return spark.read.parquet(f"{base}/out").select("seq_no", "arrived_at", "line")


def live_like_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total likes per gender pair from the log's bare lines, as a live text source would send them."""
    base = run_dir(spark, "live_likes")
    q = ls.start_line_counts(
        _source(spark, folder).select("line"), _handles(spark, folder), f"{base}/out", f"{base}/checkpoint", ls.FileEndpoint(f"{base}/endpoint"), UNTIL_CONSUMED
    )
    ls.run_to_end(q)
    return ls.newest(spark, f"{base}/out").select("pair", "total")


def like_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's likes grouped into sessions that end after ten idle minutes."""
    base = run_dir(spark, "like_sessions")
    ls.run_to_end(ls.start_sessions(_source(spark, folder), f"{base}/out", f"{base}/checkpoint", trigger=UNTIL_CONSUMED))
    return ls.newest(spark, f"{base}/out")


def like_returns(spark: SparkSession, folder: str) -> DataFrame:
    """When each like's owner liked back within an hour, if they did.

    Likes land as they are read, in any order; none is too late to return another or to be returned.
    """
    base = run_dir(spark, "like_returns")
    ls.run_to_end(ls.start_copy(ls.unique_likes(_source(spark, folder)), f"{base}/out", f"{base}/checkpoint", UNTIL_CONSUMED))
    return returns(spark.read.parquet(f"{base}/out"))
