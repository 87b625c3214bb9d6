"""Like-log jobs over the landed tables, as batch queries.

The streaming jobs in ``feedweave.streaming`` produce the per-second counts,
totals and reports incrementally; these batch forms answer the same
questions over the whole table at once, and check them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave.operators import likes as lk
from feedweave.session import materialize
from feedweave.sources.tables import read_table


def _likes(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Valid likes, one per event, with only ``columns`` (plus seq_no).

    Copies of an event are identical rows, so de-duplicating after parsing
    gives the same events while the shuffle carries only valid lines and
    only the needed columns.
    """
    parsed = lk.parse_likes(read_table(spark, folder, "like_log")).select("seq_no", *columns)
    return lk.distinct_events(parsed)


def like_parse(spark: SparkSession, folder: str) -> DataFrame:
    return _likes(spark, folder, ["arrived_at", "actor", "owner", "item"])


def like_enrich(spark: SparkSession, folder: str) -> DataFrame:
    lookup = lk.gender_lookup(read_table(spark, folder, "handle_profiles"))
    return lk.enrich(_likes(spark, folder, ["actor", "owner"]), lookup).select(
        "seq_no", "actor_gender", "owner_gender", "pair"
    )


def top_owners_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return lk.top_owners(_likes(spark, folder, ["arrived_at", "owner"]), 10)


def approx_distinct_likers_per_owner(spark: SparkSession, folder: str) -> DataFrame:
    return lk.distinct_likers(_likes(spark, folder, ["actor", "owner"]))


def hourly_pair_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour and gender pair: counted likes and their share of the hour.

    Shows whether the like mix between genders shifts during the day. The
    share divides by the hour's total over its (few) pair rows.
    """
    lookup = lk.gender_lookup(read_table(spark, folder, "handle_profiles"))
    pairs = lk.enrich(_likes(spark, folder, ["arrived_at", "actor", "owner"]), lookup)
    counts = pairs.groupBy(F.window("arrived_at", "1 hour").start.alias("hour_start"), "pair").agg(
        F.count(F.lit(1)).alias("n")
    )
    hour = Window.partitionBy("hour_start")
    return counts.select("hour_start", "pair", "n", (F.col("n") / F.sum("n").over(hour)).cast("double").alias("share"))


def mutual_likes_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Couples of users linked by a like, and how many like each other, per pair of genders.

    Likes are grouped by the two handles, so the likers of a popular user never meet.
    """
    likes = lk.parse_likes(read_table(spark, folder, "like_log")).where("actor != owner")
    couples = likes.groupBy(F.least("actor", "owner").alias("a"), F.greatest("actor", "owner").alias("b")).agg(
        (F.bool_or(F.col("actor") < F.col("owner")) & F.bool_or(F.col("actor") > F.col("owner"))).alias("both")
    )
    lookup = lk.gender_lookup(read_table(spark, folder, "handle_profiles"))
    known = lk.enrich(couples.withColumnsRenamed({"a": "actor", "b": "owner"}), lookup)
    pair = F.concat(F.least("actor_gender", "owner_gender"), F.greatest("actor_gender", "owner_gender"))
    return known.groupBy(pair.alias("pair")).agg(F.count("*").alias("couples"), F.count_if("both").alias("mutual"))


def daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and owner liked in it, how many different users liked them in the last 24 hours."""
    summaries = materialize(lk.hourly_likers(_likes(spark, folder, ["arrived_at", "actor", "owner"])), "hourly_likers")
    return lk.reach(summaries)


def liker_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of first like and day since, how many of those users liked again that day.

    A user has at most one row per day before the days of one user are compared.
    """
    likes = lk.parse_likes(read_table(spark, folder, "like_log"))
    day = F.window("arrived_at", "1 day").start.cast("date")
    days = materialize(likes.select("actor", day.alias("day")).distinct(), "days_of_likers")
    first = F.min("day").over(Window.partitionBy("actor"))
    counts = days.withColumn("cohort_day", first).groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count("*").alias("users"))
    sizes = counts.where("days_later = 0").select("cohort_day", F.col("users").alias("size"))
    last = days.agg(F.max("day").alias("last"))
    every = sizes.join(F.broadcast(last)).select("cohort_day", "size", F.explode(F.sequence(F.lit(0), F.date_diff("last", "cohort_day"))).alias("days_later"))
    users = F.coalesce("users", F.lit(0))
    return every.join(counts, ["cohort_day", "days_later"], "left").select("cohort_day", "days_later", users.alias("users"), (users / F.col("size")).alias("share"))


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second pair counts with running totals, computed in one batch."""
    handles = read_table(spark, folder, "handle_profiles")
    likes = lk.enrich(_likes(spark, folder, ["arrived_at", "actor", "owner"]), lk.gender_lookup(handles))
    return lk.with_totals(lk.per_second(likes))


# Reference SQL (DuckDB) ------------------------------------------------------------------

_EVENTS = "(SELECT DISTINCT seq_no, arrived_at, line FROM like_log)"
_LIKE_RE = "'([A-Za-z0-9_]+) likes ([A-Za-z0-9_]+) s ([A-Za-z0-9_]+)'"

LIKE_PARSE_SQL = f"""
SELECT seq_no, arrived_at,
       regexp_extract(line, {_LIKE_RE}, 1) AS actor,
       regexp_extract(line, {_LIKE_RE}, 2) AS owner,
       regexp_extract(line, {_LIKE_RE}, 3) AS item
FROM {_EVENTS} WHERE regexp_full_match(line, {_LIKE_RE})
"""

LIKE_ENRICH_SQL = f"""
WITH p AS ({LIKE_PARSE_SQL})
SELECT p.seq_no, a.gender AS actor_gender, o.gender AS owner_gender, a.gender || o.gender AS pair
FROM p JOIN handle_profiles a ON a.handle = p.actor JOIN handle_profiles o ON o.handle = p.owner
WHERE a.gender IS NOT NULL AND o.gender IS NOT NULL
"""

_ENRICHED = f"""
WITH p AS ({LIKE_PARSE_SQL}),
e AS (SELECT p.arrived_at, a.gender || o.gender AS pair
      FROM p JOIN handle_profiles a ON a.handle = p.actor JOIN handle_profiles o ON o.handle = p.owner
      WHERE a.gender IS NOT NULL AND o.gender IS NOT NULL)
"""

STREAM_BATCH_COUNTS_SQL = _ENRICHED + (
    "SELECT date_trunc('second', arrived_at) AS batch_start, pair, count(*) AS n FROM e GROUP BY 1, 2"
)

LIKE_STREAM_JOB_SQL = _ENRICHED + """
, c AS (SELECT date_trunc('second', arrived_at) AS batch_start, pair, count(*) AS n FROM e GROUP BY 1, 2)
SELECT batch_start, pair, n, CAST(sum(n) OVER (PARTITION BY pair ORDER BY batch_start) AS BIGINT) AS total FROM c
"""

STREAM_RUNNING_TOTALS_SQL = _ENRICHED + "SELECT pair, count(*) AS total FROM e GROUP BY pair"

LIKES_PER_MINUTE_BY_PAIR_SQL = _ENRICHED + (
    "SELECT date_trunc('minute', arrived_at) AS window_start, pair, count(*) AS n FROM e GROUP BY 1, 2"
)

LIKE_LINE_REJECTS_SQL = f"""
WITH ev AS {_EVENTS},
p AS (SELECT seq_no, line,
             CASE WHEN regexp_full_match(line, {_LIKE_RE}) THEN regexp_extract(line, {_LIKE_RE}, 1) END AS actor,
             CASE WHEN regexp_full_match(line, {_LIKE_RE}) THEN regexp_extract(line, {_LIKE_RE}, 2) END AS owner
      FROM ev)
SELECT seq_no, line, reason FROM (
  SELECT p.seq_no, p.line,
    CASE WHEN p.actor IS NULL THEN 'malformed'
         WHEN a.handle IS NULL THEN 'unknown_actor'
         WHEN o.handle IS NULL THEN 'unknown_owner'
         WHEN a.gender IS NULL OR o.gender IS NULL THEN 'no_gender' END AS reason
  FROM p LEFT JOIN handle_profiles a ON a.handle = p.actor LEFT JOIN handle_profiles o ON o.handle = p.owner
) WHERE reason IS NOT NULL
"""

TOP_OWNERS_PER_HOUR_SQL = f"""
WITH p AS ({LIKE_PARSE_SQL}),
c AS (SELECT date_trunc('hour', arrived_at) AS hour_start, owner, count(*) AS n FROM p GROUP BY 1, 2),
r AS (SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, owner COLLATE "C") AS INTEGER) AS rank,
             owner, n FROM c)
SELECT * FROM r WHERE rank <= 10
"""

HOURLY_PAIR_SHARE_SQL = _ENRICHED + """
, c AS (SELECT date_trunc('hour', arrived_at) AS hour_start, pair, count(*) AS n FROM e GROUP BY 1, 2)
SELECT hour_start, pair, n, n / sum(n) OVER (PARTITION BY hour_start) AS share FROM c
"""

MUTUAL_LIKES_BY_PAIR_SQL = f"""
WITH p AS (SELECT DISTINCT actor, owner FROM ({LIKE_PARSE_SQL}) WHERE actor <> owner),
c AS (SELECT p.actor, p.owner, q.actor IS NOT NULL AS each_other
      FROM p LEFT JOIN p q ON q.actor = p.owner AND q.owner = p.actor WHERE q.actor IS NULL OR p.actor < p.owner)
SELECT least(a.gender, o.gender) || greatest(a.gender, o.gender) AS pair, count(*) AS couples, count(*) FILTER (WHERE each_other) AS mutual
FROM c JOIN handle_profiles a ON a.handle = c.actor JOIN handle_profiles o ON o.handle = c.owner
WHERE a.gender IS NOT NULL AND o.gender IS NOT NULL GROUP BY 1
"""

STREAM_LINES_SQL = "SELECT seq_no, arrived_at, line FROM like_log"

LIKER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT actor, CAST(arrived_at AS DATE) AS day FROM ({LIKE_PARSE_SQL})),
f AS (SELECT actor, min(day) AS cohort_day FROM d GROUP BY 1),
c AS (SELECT cohort_day, count(*) AS size FROM f GROUP BY 1),
g AS (SELECT cohort_day, size, CAST(unnest(range(0, (SELECT max(day) FROM d) - cohort_day + 1)) AS INTEGER) AS days_later FROM c),
u AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS users FROM d JOIN f USING (actor) GROUP BY 1, 2)
SELECT cohort_day, days_later, coalesce(users, 0) AS users, coalesce(users, 0) / size AS share FROM g LEFT JOIN u USING (cohort_day, days_later)
"""

LIKE_SESSIONS_SQL = f"""
WITH p AS ({LIKE_PARSE_SQL}),
b AS (SELECT actor, arrived_at, coalesce(arrived_at - lag(arrived_at) OVER w >= INTERVAL 10 MINUTE, true) AS new FROM p WINDOW w AS (PARTITION BY actor ORDER BY arrived_at)),
s AS (SELECT actor, arrived_at, sum(new::INT) OVER (PARTITION BY actor ORDER BY arrived_at ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT actor, min(arrived_at) AS session_start, max(arrived_at) AS last_like, count(*) AS likes FROM s GROUP BY actor, session
"""

LIKE_RETURNS_SQL = f"""
WITH p AS (SELECT * FROM ({LIKE_PARSE_SQL}) WHERE actor <> owner)
SELECT a.seq_no, a.actor, a.owner, a.arrived_at, min(b.arrived_at) AS returned_at
FROM p a LEFT JOIN p b ON b.actor = a.owner AND b.owner = a.actor AND b.arrived_at > a.arrived_at AND b.arrived_at <= a.arrived_at + INTERVAL 1 HOUR
GROUP BY 1, 2, 3, 4
"""

LIVE_LIKE_COUNTS_SQL = f"""
WITH l AS (SELECT unnest(regexp_split_to_array(line, '\\r\\n|\\r|\\n')) AS line FROM like_log),
p AS (SELECT regexp_extract(line, {_LIKE_RE}, 1) AS actor, regexp_extract(line, {_LIKE_RE}, 2) AS owner FROM l WHERE regexp_full_match(line, {_LIKE_RE}))
SELECT a.gender || o.gender AS pair, count(*) AS total
FROM p JOIN handle_profiles a ON a.handle = p.actor JOIN handle_profiles o ON o.handle = p.owner
WHERE a.gender IS NOT NULL AND o.gender IS NOT NULL GROUP BY 1
"""
