"""Questions about users' current and past profiles, answered from the feed.

A user's current profile is the last record of their key. Jobs that need a few
attributes read only those; no export or table is written on the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave.functions.text import decimal_int, decimal_number, strip_cr
from feedweave.operators import records as rec
from feedweave.operators import snapshot as snap
from feedweave.operators.profiles import PROFILE_FIELDS, count_by_gender_where
from feedweave.plans.feed_jobs import FEED_ATTRS_SQL, keyed_records, snapshot_load
from feedweave.sources.catalog import replace_table
from feedweave.sources.tables import read_table

HISTORY_TABLE = "profile_history"


def _ordered_records(spark: SparkSession, folder: str) -> DataFrame:
    records = keyed_records(read_table(spark, folder, "profile_feed"))
    return rec.with_write_order(records, read_table(spark, folder, "feed_files"))


def current_attributes(ordered: DataFrame, names: Sequence[str]) -> DataFrame:
    """``key`` and the named attributes of each key's last record, '' where it lacks one.

    All other attributes are dropped before the shuffle by key.
    """
    narrow = ordered.withColumn("attrs", F.filter("attrs", lambda a: a["name"].isin(list(names))))
    latest = rec.with_collapsed_map(snap.latest_per_key(narrow, ["attrs"]), ["key"])
    return latest.select("key", *[F.coalesce(F.try_element_at("_m", F.lit(n)), F.lit("")).alias(n) for n in names])


def initiators_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Who initiates friend requests, men or women, straight from the raw feed."""
    users = current_attributes(_ordered_records(spark, folder), ["gender", "friendships_initiated"])
    return count_by_gender_where(users, decimal_number("friendships_initiated") == 1.0)


def initiators_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Share of users who initiated exactly one friendship, per gender and ten years of age.

    Users of another gender, or whose age is not a whole number, are left out.
    """
    users = current_attributes(_ordered_records(spark, folder), ["gender", "age", "friendships_initiated"])
    age = F.when(~F.col("age").startswith("-"), decimal_int("age"))
    return (
        users.where(F.col("gender").isin("male", "female"))
        .select("gender", (age - age % 10).alias("age_from"), (decimal_number("friendships_initiated") == 1.0).alias("one"))
        .where("age_from IS NOT NULL")
        .groupBy("gender", "age_from")
        .agg(F.count("*").alias("users"), F.count_if("one").alias("initiators"))
        .withColumn("share", F.col("initiators") / F.col("users"))
    )


def profile_answers_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows of users with over 100 friends (men marked) or with the most likes received.

    The snapshot holds text; a value that is not a whole number matches nothing.
    """
    users = snapshot_load(spark, folder)
    friends, likes = decimal_int("friend_count"), decimal_int("likes_received")
    most = users.agg(F.max(likes)).first()[0]

    def holds(condition):
        return F.coalesce(condition, F.lit(False))

    return users.select(
        "*",
        holds(friends > 100).alias("over_100"),
        holds((friends > 100) & (F.col("gender") == "male")).alias("male_over_100"),
        holds(likes == F.lit(most).cast("int")).alias("most_likes"),
    ).where("over_100 OR most_likes")


def feed_export_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Where the feed's current profiles and the tab-separated export disagree: one row per user and field.

    A user on one side only gives one row for ``userid``. '', 'NA' and absent values are missing, and
    a user's last export line counts.
    """

    def value(c):
        return F.when(~c.isin("", "NA"), c)

    others = PROFILE_FIELDS[1:]
    feed = current_attributes(_ordered_records(spark, folder), others)
    feed = feed.select(value(F.col("key")).alias("userid"), F.struct(*[value(F.col(n)).alias(n) for n in others]).alias("f"))
    fields = F.split(strip_cr("line"), "\t", -1)
    cells = [value(F.try_element_at(fields, F.lit(i))).alias(n) for i, n in enumerate(PROFILE_FIELDS, start=1)]
    export = (
        read_table(spark, folder, "profile_export")
        .select(cells[0], F.struct(*cells[1:]).alias("e"), F.struct("export_file", "line_no").alias("at"))
        .where("userid IS NOT NULL")
        .groupBy("userid")
        .agg(F.max_by("e", "at").alias("e"))
    )

    def difference(name, ours, theirs):
        return F.struct(F.lit(name).alias("field"), ours.alias("feed_value"), theirs.alias("export_value"))

    nothing = F.lit(None).cast("string")
    per_field = F.array(*[difference(n, F.col(f"f.{n}"), F.col(f"e.{n}")) for n in others])
    differences = (
        F.when(F.col("e").isNull(), F.array(difference("userid", F.col("userid"), nothing)))
        .when(F.col("f").isNull(), F.array(difference("userid", nothing, F.col("userid"))))
        .otherwise(F.filter(per_field, lambda d: ~d["feed_value"].eqNullSafe(d["export_value"])))
    )
    return feed.where("userid IS NOT NULL").join(export, "userid", "full").select("userid", F.inline(differences))


def profile_versions(ordered: DataFrame) -> DataFrame:
    """Each key's profiles over time: ``key, version, valid_from, valid_to, profile``.

    A record that changes nothing starts no version. Only the last record of a key per landing
    time reaches the window, so a key has at most one row there for each time files landed.
    """
    landed = ordered.groupBy("key", "landed_at").agg(F.max_by("attrs", F.struct("feed_file", "first_line")).alias("attrs"))
    profiles = landed.select("key", "landed_at", F.array_sort(rec.collapsed("attrs")).alias("pairs"))
    by_time = Window.partitionBy("key").orderBy("landed_at")
    changed = profiles.withColumn("before", F.lag("pairs").over(by_time)).where("NOT pairs <=> before")
    return changed.select(
        "key",
        F.row_number().over(by_time).alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_time).alias("valid_to"),
        F.map_from_entries("pairs").alias("profile"),
    )


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each user's profile with the time it was current, written as a table."""
    replace_table(profile_versions(_ordered_records(spark, folder)), HISTORY_TABLE)
    return spark.table(HISTORY_TABLE)


# Reference SQL (DuckDB) ------------------------------------------------------------------


def _current(names: Sequence[str]) -> str:
    """Common tables up to ``s``: each key's last record with the named attributes."""
    values = ", ".join(f"coalesce(string_agg(a.value, ',' ORDER BY a.line_no) FILTER (WHERE a.name = '{n}'), '') AS {n}" for n in names)
    last = ", ".join(f"arg_max({n}, o) AS {n}" for n in names)
    return FEED_ATTRS_SQL + f"""
, w AS (SELECT r.key, (f.landed_at, r.feed_file, r.first_line) AS o, {values}
        FROM r JOIN a USING (feed_file, rs) LEFT JOIN feed_files f ON f.file_name = r.feed_file
        WHERE r.key IS NOT NULL GROUP BY r.key, f.landed_at, r.feed_file, r.first_line),
s AS (SELECT key, {last} FROM w GROUP BY key)
"""


_ONE = r"regexp_full_match(friendships_initiated, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(friendships_initiated AS DOUBLE) = 1"

INITIATORS_FROM_FEED_SQL = _current(["gender", "friendships_initiated"]) + f"""
SELECT g.gender, count(s.key) AS n FROM (VALUES ('male'), ('female')) g(gender)
LEFT JOIN s ON s.gender = g.gender AND {_ONE} GROUP BY g.gender
"""

INITIATORS_BY_AGE_BAND_SQL = _current(["gender", "age", "friendships_initiated"]) + f"""
SELECT gender, CAST(TRY_CAST(age AS INTEGER) // 10 * 10 AS INTEGER) AS age_from, count(*) AS users,
       count(*) FILTER (WHERE {_ONE}) AS initiators, count(*) FILTER (WHERE {_ONE}) / count(*) AS share
FROM s WHERE gender IN ('male', 'female') AND regexp_full_match(age, '[0-9]+') AND TRY_CAST(age AS INTEGER) IS NOT NULL
GROUP BY 1, 2
"""

_FIELDS = [f"SELECT key AS userid, '{n}' AS field, nullif(nullif({n}, ''), 'NA') AS v FROM s" for n in PROFILE_FIELDS[1:]]
_CELLS = [
    f"SELECT userid, '{n}' AS field, nullif(nullif(c[{i}], ''), 'NA') AS v FROM x" for i, n in enumerate(PROFILE_FIELDS[1:], start=2)
]
FEED_EXPORT_DIFF_SQL = _current(PROFILE_FIELDS[1:]) + f"""
, c AS (SELECT export_file, line_no, string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, chr(9)) AS c
        FROM profile_export),
x AS (SELECT c[1] AS userid, arg_max(c, (export_file, line_no)) AS c FROM c WHERE c[1] NOT IN ('', 'NA') GROUP BY c[1]),
ours AS ({" UNION ALL ".join(_FIELDS)}),
theirs AS ({" UNION ALL ".join(_CELLS)})
SELECT userid, field, ours.v AS feed_value, theirs.v AS export_value
FROM ours JOIN theirs USING (userid, field) WHERE ours.v IS DISTINCT FROM theirs.v
UNION ALL SELECT key, 'userid', key, NULL FROM s WHERE key NOT IN ('', 'NA') AND key NOT IN (SELECT userid FROM x)
UNION ALL SELECT userid, 'userid', NULL, userid FROM x WHERE userid NOT IN (SELECT key FROM s)
"""
