"""Profile export jobs: typed load, checks, filters, counts, maxima, histograms.

Each ``(spark, folder)`` function reads ``profile_export`` from ``folder``.
The ``*_SQL`` constants state the same results in plain SQL over the landed
tables (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.operators import histogram as hist
from feedweave.operators import profiles as prof
from feedweave.session import run_dir
from feedweave.sources.catalog import replace_table
from feedweave.sources.tables import read_table


def typed(spark: SparkSession, folder: str) -> DataFrame:
    return prof.typed_profiles(read_table(spark, folder, "profile_export"))


def typed_profile_load(spark: SparkSession, folder: str) -> DataFrame:
    return typed(spark, folder)


def export_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that break the positional schema, written to the ``export_quarantine`` table."""
    replace_table(prof.export_problems(read_table(spark, folder, "profile_export")), "export_quarantine")
    return spark.table("export_quarantine")


def friend_count_over_100(spark: SparkSession, folder: str) -> DataFrame:
    return prof.above(typed(spark, folder), "friend_count", 100)


def male_friend_count_over_100(spark: SparkSession, folder: str) -> DataFrame:
    return prof.above(typed(spark, folder), "friend_count", 100, equals={"gender": "male"})


def count_initiators(spark: SparkSession, folder: str) -> DataFrame:
    return prof.count_by_gender_where(typed(spark, folder), F.col("friendships_initiated") == 1)


def top_likes_received_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prof.rows_at_max(typed(spark, folder), "likes_received")


def global_max(spark: SparkSession, folder: str) -> DataFrame:
    return prof.column_max(typed(spark, folder), "likes_received", "max_likes_received")


def global_max_lexical(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest raw likes_received text, compared as strings ('999' beats '1000')."""
    from feedweave.functions.text import strip_cr

    fields = F.split(strip_cr("line"), "\t", -1)
    raw = read_table(spark, folder, "profile_export").select(F.try_element_at(fields, F.lit(11)).alias("v"))
    return raw.where(F.col("v") != "").agg(F.max("v").alias("max_text"))


def filter_known_gender(spark: SparkSession, folder: str) -> DataFrame:
    return prof.known(typed(spark, folder), "gender")


def filter_range(spark: SparkSession, folder: str) -> DataFrame:
    return prof.within(typed(spark, folder), "friend_count", 0, 1000)


def likes_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return prof.summarize_by(typed(spark, folder), "gender", "likes_received")


def duplicate_userids(spark: SparkSession, folder: str) -> DataFrame:
    return prof.repeated_users(read_table(spark, folder, "profile_export"))


FRIEND_COUNT_QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def friend_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return prof.quantiles(typed(spark, folder), "friend_count", FRIEND_COUNT_QUANTILES, rank_error=0.01)


def approx_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    return prof.approx_distinct(typed(spark, folder), "user_name", "names", rsd=0.01)


def name_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """How users write their names: profile rows per shape, such as two capitalised words."""
    from feedweave.functions.text import name_shape

    names = typed(spark, folder).where("user_name IS NOT NULL")
    return names.groupBy(name_shape("user_name").alias("shape")).agg(F.count("*").alias("n"))


def hist_birth_day(spark: SparkSession, folder: str) -> DataFrame:
    return hist.equal_bins(typed(spark, folder), "dob_day", bins=30)


def hist_friend_count(spark: SparkSession, folder: str) -> DataFrame:
    return hist.fixed_width(typed(spark, folder), "friend_count", 25, 0, 1000)


def hist_friends_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return hist.fixed_width(prof.known(typed(spark, folder), "gender"), "friend_count", 25, 0, 1000, by=["gender"])


def hist_age(spark: SparkSession, folder: str) -> DataFrame:
    return hist.fixed_width(typed(spark, folder), "age", 1, 8, 113)


def rows_to_attrs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows as ordered (name, value) pairs; NULL columns omitted."""
    from feedweave.operators.records import to_records

    return to_records(typed(spark, folder), prof.PROFILE_FIELDS, keep=["export_file", "line_no"])


def export_feed_rows(export: DataFrame) -> DataFrame:
    """Feed rows of export lines: a marker (pos 0), then ``name||value|L|`` per non-empty field."""
    from feedweave.functions.text import CR_OR_LF, MARKER, attribute_line, fail_on_line_terminator, strip_cr

    line = strip_cr("line")
    fields = F.slice(F.split(line, "\t", -1), 1, 16)
    names = F.array(*[F.lit(n) for n in prof.PROFILE_FIELDS])
    pairs = F.filter(
        F.transform(fields, lambda v, i: F.struct((i + 1).alias("pos"), F.element_at(names, i + 1).alias("name"), v.alias("value"))),
        lambda p: p["value"] != "",
    )
    nonempty = export.where(line != "")
    marker = nonempty.select("export_file", "line_no", F.lit(0).alias("pos"), F.lit(MARKER).alias("line"))
    body = nonempty.select("export_file", "line_no", F.explode(pairs).alias("p")).select(
        "export_file",
        "line_no",
        F.col("p.pos").cast("int").alias("pos"),
        attribute_line(F.col("p.name"), fail_on_line_terminator(F.col("p.value"), "export_to_feed", CR_OR_LF)).alias("line"),
    )
    return marker.unionByName(body)


def write_feed_rows(rows: DataFrame, path: str) -> None:
    """Write feed rows as text, each record's lines together in ``pos`` order."""
    blocks = rows.groupBy("export_file", "line_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "line"))), lambda x: x["line"]), "\n").alias("block")
    )
    blocks.select("block").write.mode("errorifexists").option("lineSep", "\n").text(path)


def export_to_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every export line into a feed record and write the feed."""
    rows = export_feed_rows(read_table(spark, folder, "profile_export"))
    write_feed_rows(rows, run_dir(spark, "export_to_feed"))
    return rows


SAMPLE_LINES = 49


def sample_feed(spark: SparkSession, folder: str) -> DataFrame:
    """A sample feed of the first 49 export lines, written as one file."""
    export = read_table(spark, folder, "profile_export")
    first = export.orderBy("export_file", "line_no").limit(SAMPLE_LINES)
    rows = export_feed_rows(first)
    write_feed_rows(rows.coalesce(1), run_dir(spark, "sample_feed"))
    return rows


# Reference SQL (DuckDB) ------------------------------------------------------------------

# Typed profile rows: fields by position, numbers only when they are digits.
TYPED_PROFILES_SQL = """
WITH l AS (
  SELECT export_file, line_no,
         string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, chr(9)) AS f
  FROM profile_export
)
SELECT export_file, line_no,
  CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS userid,
  CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
  CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS dob_day,
  CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS dob_year,
  CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS dob_month,
  CASE WHEN f[6] NOT IN ('', 'NA') THEN f[6] END AS gender,
  CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS tenure,
  CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS friend_count,
  CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS friendships_initiated,
  CASE WHEN regexp_full_match(f[10], '-?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS likes,
  CASE WHEN regexp_full_match(f[11], '-?[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END AS likes_received,
  CASE WHEN regexp_full_match(f[12], '-?[0-9]+') THEN TRY_CAST(f[12] AS INTEGER) END AS mobile_likes,
  CASE WHEN regexp_full_match(f[13], '-?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS mobile_likes_received,
  CASE WHEN regexp_full_match(f[14], '-?[0-9]+') THEN TRY_CAST(f[14] AS INTEGER) END AS www_likes,
  CASE WHEN regexp_full_match(f[15], '-?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END AS www_likes_received,
  CASE WHEN f[16] <> '' THEN f[16] END AS user_name
FROM l
"""


def _over_typed(body: str) -> str:
    return f"WITH typed AS ({TYPED_PROFILES_SQL})\n{body}"


FRIEND_COUNT_OVER_100_SQL = _over_typed("SELECT * FROM typed WHERE friend_count > 100")
MALE_FRIEND_COUNT_OVER_100_SQL = _over_typed("SELECT * FROM typed WHERE friend_count > 100 AND gender = 'male'")
COUNT_INITIATORS_SQL = _over_typed(
    "SELECT g.gender, CAST(count(t.gender) AS BIGINT) AS n FROM (VALUES ('male'), ('female')) g(gender) "
    "LEFT JOIN typed t ON t.gender = g.gender AND t.friendships_initiated = 1 GROUP BY g.gender"
)
TOP_LIKES_RECEIVED_ROWS_SQL = _over_typed(
    "SELECT * FROM typed WHERE likes_received = (SELECT max(likes_received) FROM typed)"
)
GLOBAL_MAX_SQL = _over_typed("SELECT max(likes_received) AS max_likes_received FROM typed")
GLOBAL_MAX_LEXICAL_SQL = """
SELECT max(v) AS max_text FROM (
  SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, chr(9))[11] AS v
  FROM profile_export
) WHERE v IS NOT NULL AND v <> ''
"""
FILTER_KNOWN_GENDER_SQL = _over_typed("SELECT * FROM typed WHERE gender IS NOT NULL")
FILTER_RANGE_SQL = _over_typed("SELECT * FROM typed WHERE friend_count BETWEEN 0 AND 1000")
LIKES_BY_GENDER_SQL = _over_typed(
    "SELECT gender, count(*) AS users, CAST(sum(likes_received) AS BIGINT) AS total, "
    "avg(likes_received) AS mean FROM typed WHERE gender IS NOT NULL GROUP BY gender"
)
DUPLICATE_USERIDS_SQL = _over_typed(
    "SELECT t.userid, count(*) AS lines, count(DISTINCT CASE WHEN suffix(e.line, chr(13)) THEN e.line[1:-2] "
    "ELSE e.line END) AS variants FROM typed t JOIN profile_export e USING (export_file, line_no) "
    "WHERE t.userid IS NOT NULL GROUP BY t.userid HAVING count(*) >= 2"
)
HIST_FRIEND_COUNT_SQL = _over_typed(
    "SELECT b.bin::INTEGER AS bin, (25 * b.bin)::INTEGER AS lo, (25 * b.bin + 25)::INTEGER AS hi, "
    "count(t.friend_count)::BIGINT AS n FROM range(40) b(bin) LEFT JOIN typed t "
    "ON t.friend_count BETWEEN 0 AND 1000 AND least(t.friend_count // 25, 39) = b.bin GROUP BY b.bin"
)
HIST_FRIENDS_BY_GENDER_SQL = _over_typed(
    "SELECT g.gender, b.bin::INTEGER AS bin, (25 * b.bin)::INTEGER AS lo, (25 * b.bin + 25)::INTEGER AS hi, "
    "count(t.friend_count)::BIGINT AS n FROM (SELECT DISTINCT gender FROM typed WHERE gender IS NOT NULL) g "
    "CROSS JOIN range(40) b(bin) LEFT JOIN typed t ON t.gender = g.gender AND t.friend_count BETWEEN 0 AND 1000 "
    "AND least(t.friend_count // 25, 39) = b.bin GROUP BY g.gender, b.bin"
)
HIST_AGE_SQL = _over_typed(
    "SELECT b.bin::INTEGER AS bin, (8 + b.bin)::INTEGER AS lo, (9 + b.bin)::INTEGER AS hi, "
    "count(t.age)::BIGINT AS n FROM range(105) b(bin) LEFT JOIN typed t "
    "ON t.age BETWEEN 8 AND 113 AND least(t.age - 8, 104) = b.bin GROUP BY b.bin"
)
HIST_BIRTH_DAY_SQL = _over_typed(
    """, s AS (SELECT min(dob_day) AS lo, max(dob_day) AS hi FROM typed)
SELECT b.bin::INTEGER AS bin, (s.lo + b.bin * (s.hi - s.lo) / 30.0)::DOUBLE AS lo,
       (s.lo + (b.bin + 1) * (s.hi - s.lo) / 30.0)::DOUBLE AS hi, count(t.dob_day)::BIGINT AS n
FROM s CROSS JOIN range(30) b(bin)
LEFT JOIN typed t ON t.dob_day IS NOT NULL
  AND least(((t.dob_day - s.lo) * 30) // (s.hi - s.lo), 29) = b.bin
WHERE s.hi > s.lo
GROUP BY b.bin, s.lo, s.hi
UNION ALL
SELECT 0, s.lo::DOUBLE, s.hi::DOUBLE, (SELECT count(dob_day) FROM typed)::BIGINT FROM s WHERE s.hi = s.lo"""
)
ROWS_TO_ATTRS_SQL = None
EXPORT_VALIDATION_SQL = """
WITH l AS (
  SELECT export_file, line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t
  FROM profile_export
), f AS (SELECT export_file, line_no, t, string_split(t, chr(9)) AS f FROM l)
SELECT export_file, line_no, reason FROM (
  SELECT export_file, line_no,
    CASE WHEN t = '' THEN 'empty_line'
         WHEN len(f) <> 16 THEN 'field_count'
         WHEN len(list_filter([f[1], f[2], f[3], f[4], f[5], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14], f[15]],
              lambda x: x <> '' AND x <> 'NA' AND NOT regexp_full_match(x, '-?[0-9]+'))) > 0 THEN 'bad_number'
         WHEN f[6] NOT IN ('male', 'female', 'NA', '') THEN 'bad_gender'
    END AS reason
  FROM f
) WHERE reason IS NOT NULL
"""
