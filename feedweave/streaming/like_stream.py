"""The like stream: per-batch pair counts, durable running totals and reports.

Lines arrive as ``seq_no, arrived_at, line``. A stored event may arrive twice
(identical rows), at any distance, so the ``seq_no`` of every counted like stays
in the stream's state and no like is too late to count; a long-running stream
keeps that state on disk with the RocksDB provider. Batches are
arrival seconds: ``batch_start`` is ``arrived_at`` truncated to the second.

``start_like_counts`` writes the per-second pair counts of each micro-batch to a
folder named by the micro-batch, which a replay overwrites. Nothing else is
read or written, so a restart counts no like twice and loses none, and a micro-batch
costs the same however long the stream has run. Totals and reports are derived
from all counts (``final_counts``, ``final_reports``).

A second is reported once, when it can no longer change. Landed files may hold
lines of any age, so their reports are sent after the last one (``send_reports``).
A live stream is given an endpoint and reports each second as soon as a later one
begins; a like that comes behind counts in the second then open.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedweave.operators import likes as lk
from feedweave.session import materialize

LIKE_LOG_SCHEMA = "seq_no bigint, arrived_at timestamp, line string"


def like_source(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, name_filter: str | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` as like lines.

    ``path`` is a landing folder; new files are picked up as they land.
    ``name_filter`` (a glob on file names) selects one table among others.
    """
    reader = spark.readStream.schema(LIKE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(path)


def line_stream(spark: SparkSession, fmt: str = "socket", **options) -> DataFrame:
    """Unbounded text lines with their arrival time: ``arrived_at, line``.

    ``fmt`` is a Spark streaming source of text lines, ``socket`` (with
    ``host`` and ``port``) for a live feed or ``text`` (with ``path``) for
    replayed files; arrival time is the processing time of the micro-batch.
    Lines carry no sequence number, so each counts as an event of its own; a
    replayed micro-batch overwrites its own output and counts nothing twice.
    """
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(F.current_timestamp().alias("arrived_at"), F.col("value").alias("line"))


def table_source(spark: SparkSession, folder: str, table: str = "like_log", **options) -> DataFrame:
    """Stream a landed table ``<folder>/<table>.parquet``, a single file or a folder of parts."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet"):
        return like_source(spark, folder, name_filter=f"{table}.parquet", **options)
    return like_source(spark, path, **options)


def unique_events(stream: DataFrame) -> DataFrame:
    """Drop repeated ``seq_no`` rows, however far apart they arrive."""
    return stream.dropDuplicates(["seq_no"])


def unique_likes(stream: DataFrame) -> DataFrame:
    """Valid likes, one per ``seq_no``; without that column every line is a like of its own.

    Lines are parsed before de-duplication (copies are identical rows), so
    the de-duplication state holds only valid likes.
    """
    if "seq_no" not in stream.columns:
        return lk.parse_likes(stream.withColumn("seq_no", F.lit(None).cast("bigint")))
    return lk.parse_likes(stream).dropDuplicates(["seq_no"])


# Endpoints ------------------------------------------------------------------------------


class FileEndpoint:
    """Delivers each batch's report as JSON lines in a folder per micro-batch.

    Lines carry their second and ``seq``, so the part files are written in
    parallel; a replayed micro-batch overwrites its own folder with identical lines.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def deliver(self, report: DataFrame, batch_id: int) -> None:
        """Write the report of one state version (micro-batch) to its own file."""
        (
            report.select(F.to_json(F.struct("batch_start", "seq", "text")).alias("value"))
            .write.mode("overwrite")
            .option("lineSep", "\n")
            .text(f"{self.path}/version={batch_id}")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("batch_start timestamp, seq int, text string").json(self.path).select(
            "batch_start", "seq", "text"
        )


class ConnectionEndpoint:
    """Sends each batch's report lines, in order, over one client connection.

    ``connect`` returns an object with ``sendall(bytes)`` and ``close()``; it
    runs in the task, so it must be importable there (for example a socket
    factory bound to a host and port). Delivery is at least once.
    """

    def __init__(self, connect: Callable[[], object]):
        self.connect = connect

    def deliver(self, report: DataFrame, batch_id: int) -> None:
        connect = self.connect

        def send(rows):
            conn = connect()
            try:
                for r in rows:
                    conn.sendall((r["text"] + "\n").encode("utf-8"))
            finally:
                conn.close()

        report.repartition(1).sortWithinPartitions("batch_start", "seq").foreachPartition(send)


# The pair-count job ------------------------------------------------------------------------


def _send_closed(spark: SparkSession, likes: DataFrame, batch_id: int, out: str, endpoint: FileEndpoint | ConnectionEndpoint) -> DataFrame:
    """Report the seconds that a live micro-batch closes; returns its counts as they are reported.

    The state of a micro-batch is one row per pair for the open second, and one without
    ``batch_start`` for all seconds before it. Only the state of the micro-batch before is read.
    """
    counts = lk.per_second(likes)
    if batch_id:
        state = spark.read.parquet(f"{out}/open/batch_id={batch_id - 1}")
    else:
        state = spark.createDataFrame([], "batch_start timestamp, pair string, n long")
    still_open = F.lit(state.agg(F.max("batch_start")).first()[0]).cast("timestamp")
    # greatest() passes over a null: the first likes open their own second.
    counts = counts.groupBy(F.greatest("batch_start", still_open).alias("batch_start"), "pair").agg(F.sum("n").alias("n"))
    known = materialize(state.unionByName(counts).groupBy("batch_start", "pair").agg(F.sum("n").alias("n")), "live_seconds")
    newest = F.lit(known.agg(F.max("batch_start")).first()[0]).cast("timestamp")
    second = F.when(F.col("batch_start") == newest, newest)
    known.groupBy(second.alias("batch_start"), "pair").agg(F.sum("n").alias("n")).coalesce(1).write.mode("overwrite").parquet(f"{out}/open/batch_id={batch_id}")
    closed = known.where(F.col("batch_start").isNull() | (F.col("batch_start") < newest))
    totals = lk.with_totals(lk.with_silent_pairs(closed)).where(F.col("batch_start").isNotNull())
    endpoint.deliver(lk.report_lines(totals), batch_id)
    return counts


def process_batch(
    batch: DataFrame, batch_id: int, lookup: DataFrame, out: str, endpoint: FileEndpoint | ConnectionEndpoint | None = None
) -> None:
    """Write the per-second pair counts of a micro-batch of parsed likes; report closed seconds to ``endpoint``."""
    likes = lk.enrich(batch, lookup)
    counts = lk.per_second(likes) if endpoint is None else _send_closed(batch.sparkSession, likes, batch_id, out, endpoint)
    counts.write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")


def start_like_counts(
    events: DataFrame,
    handles: DataFrame,
    out: str,
    checkpoint: str,
    endpoint: FileEndpoint | ConnectionEndpoint | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the pair-count stream; ``trigger`` defaults to one-second processing-time batches.

    Give an ``endpoint`` for live input only; after a replay of landed files, call ``send_reports``.
    """
    lookup = lk.gender_lookup(handles)
    trigger = trigger or {"processingTime": "1 second"}
    return (
        unique_likes(events)
        .writeStream.foreachBatch(lambda df, b: process_batch(df, b, lookup, out, endpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _seconds(spark: SparkSession, out: str) -> DataFrame:
    """``batch_start, pair, n`` over all micro-batches; a second may have parts in several."""
    parts = spark.read.schema("batch_start timestamp, pair string, n long").parquet(f"{out}/counts")
    return parts.groupBy("batch_start", "pair").agg(F.sum("n").cast("long").alias("n"))


def final_counts(spark: SparkSession, out: str) -> DataFrame:
    """``batch_start, pair, n, total`` over all micro-batches; totals follow the time of the seconds."""
    return lk.with_totals(_seconds(spark, out))


def final_reports(spark: SparkSession, out: str) -> DataFrame:
    """``batch_start, seq, text``: the report of every second counted so far."""
    return lk.report_lines(lk.with_totals(lk.with_silent_pairs(_seconds(spark, out))))


def send_reports(spark: SparkSession, out: str, endpoint: FileEndpoint | ConnectionEndpoint) -> None:
    """Send the report of every second once the landed files have all been counted.

    Sending again gives the same lines, whatever restarts and replays came before.
    """
    endpoint.deliver(final_reports(spark, out), 0)


# Spark-state running totals, rejects and windows ---------------------------------------------


def _start_updates(counts: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Write the counts that each micro-batch changed (``update`` mode) to its own folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def start_running_totals(
    events: DataFrame, handles: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Totals per pair kept in Spark's checkpointed state store, never expired.

    Each micro-batch writes the totals it changed (``update`` mode) to its own folder.
    """
    lookup = lk.gender_lookup(handles)
    totals = lk.enrich(unique_likes(events), lookup).groupBy("pair").agg(
        F.count(F.lit(1)).alias("total")
    )
    return _start_updates(totals, out, checkpoint, trigger)


def latest_totals(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).groupBy("pair").agg(F.max_by("total", "batch_id").cast("long").alias("total"))


def start_rejects(
    events: DataFrame, handles: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Quarantine events that are not counted, as the stream runs (exactly-once file sink)."""
    return (
        lk.rejects(unique_events(events), handles)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def start_minute_counts(
    events: DataFrame, handles: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Likes per pair in one-minute arrival windows; no like is too late to count.

    A window can change as long as lines are read, so each micro-batch writes the counts
    it changed, and ``final_minutes`` closes all windows once the input has ended.
    """
    pairs = lk.enrich(unique_likes(events), lk.gender_lookup(handles))
    return _start_updates(lk.per_window(pairs, "1 minute"), out, checkpoint, trigger)


def final_minutes(spark: SparkSession, out: str) -> DataFrame:
    """``window_start, pair, n``: every window with its last count."""
    return spark.read.parquet(out).groupBy("window_start", "pair").agg(F.max_by("n", "batch_id").cast("long").alias("n"))


def start_sessions(events: DataFrame, out: str, checkpoint: str, idle: int = 600, trigger: dict | None = None) -> StreamingQuery:
    """Each user's likes in sessions that end after ``idle`` seconds: ``actor, session_start, last_like, likes``.

    Sessions stay in the stream's state, so a late like can still lengthen one or join two. Each micro-batch
    writes all sessions to its own folder.
    """
    # A window reaches up to its end and still takes in a like that comes at that moment.
    window = F.session_window("arrived_at", f"{idle * 1_000_000 - 1} microseconds")
    sessions = unique_likes(events).groupBy("actor", window.alias("w")).agg(
        F.min("arrived_at").alias("session_start"), F.max("arrived_at").alias("last_like"), F.count(F.lit(1)).alias("likes")
    )

    def write(df: DataFrame, batch_id: int) -> None:
        df.drop("w").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (
        sessions.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def newest(spark: SparkSession, out: str) -> DataFrame:
    """What the last micro-batch wrote to its folder under ``out``."""
    written = spark.read.parquet(out)
    last = written.agg(F.max("batch_id")).first()[0]
    return written.where(F.col("batch_id") == last).drop("batch_id")


# Live text lines -----------------------------------------------------------------------------


def count_lines(batch: DataFrame, batch_id: int, lookup: DataFrame, out: str, endpoint: FileEndpoint | ConnectionEndpoint | None = None) -> None:
    """Counts of a micro-batch of bare text lines, and totals since the start: ``pair, n, total``.

    Reads the totals of the micro-batch before and writes its own folder, so a replay gives the same and
    the work doesn't grow with the stream's age.
    """
    spark = batch.sparkSession
    events = batch.select(F.explode(F.split("line", "\r\n|\r|\n")).alias("line"), F.lit(None).alias("seq_no"), F.lit(None).alias("arrived_at"))
    counts = lk.enrich(lk.parse_likes(events), lookup).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    if batch_id:
        before = spark.read.parquet(f"{out}/batch_id={batch_id - 1}").select("pair", F.col("total").alias("before"))
    else:
        before = spark.createDataFrame([], "pair string, before long")
    n = F.coalesce("n", F.lit(0))
    totals = counts.join(before, "pair", "full").select("pair", n.alias("n"), (n + F.coalesce("before", F.lit(0))).alias("total"))
    totals.coalesce(1).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    if endpoint is not None:
        written = spark.read.parquet(f"{out}/batch_id={batch_id}")
        endpoint.deliver(lk.report_lines(written.withColumn("batch_start", F.lit(None).cast("timestamp"))), batch_id)


def start_line_counts(
    lines: DataFrame, handles: DataFrame, out: str, checkpoint: str,
    endpoint: FileEndpoint | ConnectionEndpoint | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Count likes by gender pair in a stream with a ``line`` column and nothing else, such as ``line_stream``.

    A value may hold several lines, which end at LF, CR or CRLF. Every line is an event of its own.
    """
    lookup = lk.gender_lookup(handles)
    return (
        lines.select("line")
        .writeStream.foreachBatch(lambda df, b: count_lines(df, b, lookup, out, endpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def start_copy(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land the raw lines as they arrive, every stored copy kept (exactly-once file sink)."""
    return (
        events.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
