"""Like events: parsing, gender lookups, per-second counts, totals and reports.

These functions take batch or streaming DataFrames alike where the operation
allows it. The handle lookup may be large (one row per user), so it is
broadcast only when its size is checked; otherwise the join shuffles and
adaptive execution splits the hot owners (one owner can receive a large
share of all likes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.functions.text import LIKE_LINE
from feedweave.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per ``seq_no``; stored copies of an event are identical rows.

    De-duplicating on the one bigint key (a sort-based aggregate) measured
    faster than a whole-row ``distinct`` (hashing every string column):
    copies are rare, so combining in each task saves almost nothing.
    """
    return log.dropDuplicates(["seq_no"])


def parse_likes(log: DataFrame) -> DataFrame:
    """Valid like lines as ``seq_no, arrived_at, actor, owner, item``; all others dropped.

    One full-match regex validates the line; a valid line has exactly five
    words separated by single spaces, so the parts come from a plain split.
    """
    words = F.split(F.col("line"), " ", -1)
    return log.where(F.col("line").rlike(LIKE_LINE)).select(
        "seq_no",
        "arrived_at",
        words[0].alias("actor"),
        words[2].alias("owner"),
        words[4].alias("item"),
    )


def gender_lookup(handles: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``handle, gender`` of handles with a known gender, broadcast if proven small."""
    known = handles.where(F.col("gender").isNotNull()).select("handle", "gender")
    if max_broadcast_rows is not None and fits_broadcast(known, max_broadcast_rows):
        return F.broadcast(known)
    return known


def enrich(likes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``actor_gender``, ``owner_gender`` and ``pair``; likes with an unknown party drop.

    ``lookup`` is ``gender_lookup(handles)``: exact, case-sensitive handles.
    """
    a = lookup.select(F.col("handle").alias("actor"), F.col("gender").alias("actor_gender"))
    o = lookup.select(F.col("handle").alias("owner"), F.col("gender").alias("owner_gender"))
    return (
        likes.join(a, "actor")
        .join(o, "owner")
        .withColumn("pair", F.concat("actor_gender", "owner_gender"))
    )


def rejects(events: DataFrame, handles: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Events that are not counted, with the first reason: malformed, unknown party, no gender."""
    h = handles.select("handle", "gender")
    if fits_broadcast(h, max_broadcast_rows):
        h = F.broadcast(h)
    parsed = events.select(
        "seq_no",
        "line",
        F.when(F.col("line").rlike(LIKE_LINE), F.regexp_extract("line", LIKE_LINE, 1)).alias("actor"),
        F.when(F.col("line").rlike(LIKE_LINE), F.regexp_extract("line", LIKE_LINE, 2)).alias("owner"),
    )
    a = h.select(F.col("handle").alias("actor"), F.lit(True).alias("_a_known"), F.col("gender").alias("_ag"))
    o = h.select(F.col("handle").alias("owner"), F.lit(True).alias("_o_known"), F.col("gender").alias("_og"))
    joined = parsed.join(a, "actor", "left").join(o, "owner", "left")
    reason = (
        F.when(F.col("actor").isNull(), F.lit("malformed"))
        .when(F.col("_a_known").isNull(), F.lit("unknown_actor"))
        .when(F.col("_o_known").isNull(), F.lit("unknown_owner"))
        .when(F.col("_ag").isNull() | F.col("_og").isNull(), F.lit("no_gender"))
    )
    return joined.select("seq_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def per_window(pairs: DataFrame, duration: str = "1 minute") -> DataFrame:
    """``window_start, pair, n``: likes per pair in tumbling arrival-time windows."""
    return pairs.groupBy(F.window("arrived_at", duration).alias("w"), "pair").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), "pair", "n"
    )


def per_second(pairs_df: DataFrame) -> DataFrame:
    """``batch_start, pair, n``: likes per arrival second and pair."""
    second = F.date_trunc("second", "arrived_at")
    return pairs_df.groupBy(second.alias("batch_start"), "pair").agg(F.count(F.lit(1)).alias("n"))


def with_totals(counts: DataFrame) -> DataFrame:
    """Add ``total`` to per-second counts: the pair's likes up to and including each second.

    Sums run within an hour and start from the pair's total before it, so no task
    gets all seconds of a pair. Rows without ``batch_start`` come first.
    """
    hour = F.coalesce(F.floor(F.unix_seconds("batch_start") / 3600), F.lit(0))
    timed = counts.withColumn("_hour", hour)
    before = Window.partitionBy("pair").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = timed.groupBy("pair", "_hour").agg(F.sum("n").alias("_in_hour"))
    openings = hours.select("pair", "_hour", F.coalesce(F.sum("_in_hour").over(before), F.lit(0)).alias("_before"))
    upto = Window.partitionBy("pair", "_hour").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)
    total = (F.col("_before") + F.sum("n").over(upto)).cast("long")
    return timed.join(openings, ["pair", "_hour"]).select("batch_start", "pair", "n", total.alias("total"))


def with_silent_pairs(counts: DataFrame) -> DataFrame:
    """Per-second counts with a row of 0 for each pair that has no like in a second.

    Collects the distinct pairs; every summary line of the report lists them all.
    """
    pairs = [r["pair"] for r in counts.select("pair").distinct().collect()]
    by_pair = F.map_from_entries(F.collect_list(F.struct("pair", "n")))
    seconds = counts.groupBy("batch_start").agg(by_pair.alias("by_pair"))
    every = seconds.select("batch_start", "by_pair", F.explode(F.lit(pairs).cast("array<string>")).alias("pair"))
    return every.select("batch_start", "pair", F.coalesce(F.col("by_pair")[F.col("pair")], F.lit(0)).alias("n"))


def report_lines(totals: DataFrame) -> DataFrame:
    """The text report: per second and pair, 'Event: ...', 'Summery: ...' and a blank line.

    ``totals`` holds ``batch_start, pair, n, total`` for every pair of a second, those
    without likes in it included (see ``with_silent_pairs``). Pairs come in ascending order; the
    summary lists every pair with a total so far. ``seq`` numbers the lines of one second from 1.
    """
    seconds = totals.where("total > 0").groupBy("batch_start").agg(F.array_sort(F.collect_list(F.struct("pair", "n", "total"))).alias("pairs"))
    text = lambda x: F.concat(x["pair"], F.lit(" is "), x["total"].cast("string"))
    summary = F.concat(F.lit("Summery: "), F.array_join(F.transform("pairs", text), " "))
    event = lambda x: F.concat(F.lit("Event: "), x["pair"], F.lit(" => "), x["n"].cast("string"))
    block = F.flatten(F.transform(F.filter("pairs", lambda x: x["n"] > 0), lambda x: F.array(event(x), F.col("summary"), F.lit(""))))
    lines = seconds.withColumn("summary", summary).select("batch_start", F.posexplode(block).alias("at", "text"))
    return lines.select("batch_start", (F.col("at") + 1).cast("int").alias("seq"), "text")


def top_owners(likes: DataFrame, k: int = 10) -> DataFrame:
    """Per arrival hour, the ``k`` most-liked owners: ``hour_start, rank, owner, n``.

    ``row_number() <= k`` lets Spark keep only k rows per hour in each task
    before the shuffle (a window group limit).
    """
    # window() buckets on the epoch, so hours are UTC hours whatever the session time zone.
    counts = likes.groupBy(F.window("arrived_at", "1 hour").start.alias("hour_start"), "owner").agg(
        F.count(F.lit(1)).alias("n")
    )
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.col("n").desc(), F.col("owner").asc()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "hour_start", F.col("rank").cast("int"), "owner", "n"
    )


def distinct_likers(likes: DataFrame) -> DataFrame:
    """Per owner, the number of distinct actors, self-likes included: ``owner, likers``.

    Counted exactly with Spark's two-phase distinct aggregate: (owner, actor)
    pairs are de-duplicated in each task, shuffled by both columns (so a hot
    owner's actors spread over many tasks), then counted per owner. A
    HyperLogLog sketch per owner would ship ~16 KB per owner per task, more
    than the pairs themselves for all but the largest owners.
    """
    return likes.groupBy("owner").agg(F.count_distinct("actor").cast("double").alias("likers"))


#: Size of the summaries of distinct likers, as a power of two: a standard error of 0.8 percent. Smaller
#: sets are kept as they are.
SUMMARY_SIZE = 14


def hourly_likers(likes: DataFrame) -> DataFrame:
    """``hour_start, owner, summary``: a mergeable summary of an owner's distinct likers in each hour."""
    hour = F.window("arrived_at", "1 hour").start
    return likes.groupBy(hour.alias("hour_start"), "owner").agg(F.hll_sketch_agg("actor", SUMMARY_SIZE).alias("summary"))


def reach(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """``hour_start, owner, likers``: an owner's distinct likers in each of their hours and those before it.

    Needs the summaries only; a new hour adds its own and merges those of the hours before.
    """
    hour = F.unix_seconds("hour_start") / 3600
    last = Window.partitionBy("owner").orderBy(hour.cast("long")).rangeBetween(1 - hours, 0)
    return summaries.select("hour_start", "owner", F.hll_sketch_estimate(F.hll_union_agg("summary").over(last)).cast("double").alias("likers"))


def returns(likes: DataFrame, within: int = 3600) -> DataFrame:
    """Each like with ``returned_at``: when its owner first liked back, at most ``within`` seconds later.

    The likes of two users are walked through once from the newest to the oldest; both directions carry the
    latest time seen so far.
    """
    time = F.unix_micros("arrived_at")
    later = Window.partitionBy(F.least("actor", "owner"), F.greatest("actor", "owner")).orderBy(-time).rangeBetween(Window.unboundedPreceding, -1)
    up, down = (F.last(F.when(x, F.col("arrived_at")), ignorenulls=True).over(later) for x in (F.col("actor") < F.col("owner"), F.col("actor") > F.col("owner")))
    back = likes.where("actor != owner").withColumn("back", F.when(F.col("actor") < F.col("owner"), down).otherwise(up))
    in_time = F.unix_micros("back") - time <= within * 1_000_000
    return back.select("seq_no", "actor", "owner", "arrived_at", F.when(in_time, F.col("back")).alias("returned_at"))
