"""Profile rows: the positional export, its checks, filters and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.functions.text import SIGNED_DIGITS, decimal_int, strip_cr

# The 16 positional fields of a profile export line, in order.
PROFILE_FIELDS = [
    "userid",
    "age",
    "dob_day",
    "dob_year",
    "dob_month",
    "gender",
    "tenure",
    "friend_count",
    "friendships_initiated",
    "likes",
    "likes_received",
    "mobile_likes",
    "mobile_likes_received",
    "www_likes",
    "www_likes_received",
    "user_name",
]
STRING_FIELDS = {"gender", "user_name"}
BIGINT_FIELDS = {"userid"}
PROFILE_COLUMNS = ["export_file", "line_no", *PROFILE_FIELDS]


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i))


def typed_profiles(export: DataFrame) -> DataFrame:
    """One typed row per export line; fields by position, unparsable numbers NULL.

    gender is NULL when absent, empty or 'NA'; user_name when absent or empty.
    """
    fields = F.split(strip_cr("line"), "\t", -1)
    cols: list[Column] = [F.col("export_file"), F.col("line_no")]
    for i, name in enumerate(PROFILE_FIELDS, start=1):
        f = _field(fields, i)
        if name == "gender":
            cols.append(F.when(~f.isin("", "NA"), f).alias(name))
        elif name == "user_name":
            cols.append(F.when(f != "", f).alias(name))
        else:
            cols.append(decimal_int(f, "bigint" if name in BIGINT_FIELDS else "int").alias(name))
    return export.select(*cols)


def export_problems(export: DataFrame) -> DataFrame:
    """Export lines that do not fit the 16-field schema, with the first reason found."""
    line = strip_cr("line")
    fields = F.split(line, "\t", -1)
    numeric = [i for i, n in enumerate(PROFILE_FIELDS, start=1) if n not in STRING_FIELDS]
    bad_number = F.exists(
        F.array(*[_field(fields, i) for i in numeric]),
        lambda v: (v != "") & (v != "NA") & ~v.rlike(SIGNED_DIGITS),
    )
    gender = _field(fields, 6)
    reason = (
        F.when(line == "", F.lit("empty_line"))
        .when(F.size(fields) != 16, F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(~gender.isin("male", "female", "NA", ""), F.lit("bad_gender"))
    )
    return export.select("export_file", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def above(df: DataFrame, column: str, threshold: float, equals: dict[str, str] | None = None) -> DataFrame:
    """Rows with ``column > threshold`` and, optionally, exact equality on other columns."""
    cond = F.col(column) > F.lit(threshold)
    for k, v in (equals or {}).items():
        cond = cond & (F.col(k) == F.lit(v))
    return df.where(cond)


def known(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def within(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows with ``lo <= column <= hi``; others are dropped, not clamped."""
    return df.where(F.col(column).between(lo, hi))


def count_by_gender_where(df: DataFrame, cond: Column, genders: Sequence[str] = ("male", "female")) -> DataFrame:
    """One row per listed gender: rows matching ``cond`` with exactly that gender (0 if none).

    One scan, one aggregate row, no shuffle of the input.
    """
    counts = df.agg(*[F.count_if(cond & (F.col("gender") == F.lit(g))).alias(f"n{i}") for i, g in enumerate(genders)])
    pairs = F.array(*[F.struct(F.lit(g).alias("gender"), F.col(f"n{i}").alias("n")) for i, g in enumerate(genders)])
    return counts.select(F.inline(pairs)).select("gender", F.col("n").cast("long"))


def column_max(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Exactly one row holding the largest non-NULL value (NULL if none)."""
    return df.agg(F.max(column).alias(alias))


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` equals its maximum, ties and repeats included.

    The maximum is a single row, so broadcasting it is bounded by construction.
    """
    top = df.agg(F.max(column).alias("_top"))
    return df.join(F.broadcast(top), F.col(column) == F.col("_top"), "left_semi")


def summarize_by(df: DataFrame, group: str, measure: str) -> DataFrame:
    """Per group: rows, sum of non-NULL ``measure`` and its mean (NULL if none)."""
    return known(df, group).groupBy(group).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(measure).cast("long").alias("total"),
        F.avg(measure).cast("double").alias("mean"),
    )


def repeated_users(export: DataFrame) -> DataFrame:
    """Userids on two or more export lines, with the number of lines and of distinct line texts.

    The userid and the line text come from one projection of the export, so
    the only shuffle is the aggregation by userid.
    """
    line = strip_cr("line")
    userid = decimal_int(_field(F.split(line, "\t", -1), 1), "bigint")
    return (
        export.select(userid.alias("userid"), line.alias("_text"))
        .where(F.col("userid").isNotNull())
        .groupBy("userid")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("_text").alias("variants"))
        .where(F.col("lines") >= 2)
    )


def quantiles(df: DataFrame, column: str, qs: Sequence[float], rank_error: float = 0.01) -> DataFrame:
    """Approximate quantiles of ``column`` with rank error well within ``rank_error``.

    ``percentile_approx`` keeps a mergeable sketch per task; accuracy is set so
    the sketch's rank error (1/accuracy) is a tenth of the allowed error.
    """
    accuracy = max(10_000, int(10 / rank_error))
    est = df.agg(F.percentile_approx(column, list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return est.where(F.col("v").isNotNull()).select(F.inline(pairs)).select(
        F.col("q").cast("double"), F.col("value").cast("int")
    )


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values (relative std. error ``rsd``)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(alias))
