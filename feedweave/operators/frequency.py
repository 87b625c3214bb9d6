"""Value frequencies: whole-name counts, frequency files and their merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.functions.text import COUNT_DIGITS, last_tab_field, strip_blanks, strip_cr
from feedweave.operators.ordering import dense_index


def last_field(export: DataFrame) -> DataFrame:
    """``export_file, line_no, value``: the text after the last TAB (the whole name)."""
    return export.select("export_file", "line_no", last_tab_field(strip_cr("line")).alias("value"))


def value_counts(values: DataFrame, column: str = "value") -> DataFrame:
    """Rows per non-empty value, compared byte for byte: ``value, n``."""
    return (
        values.where(F.col(column) != "")
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def with_value_rank(counts: DataFrame) -> DataFrame:
    """Add ``pos``: 1-based rank of ``value`` in code-point (UTF-8 byte) order."""
    return dense_index(counts, ["value"], "pos").withColumn("pos", F.col("pos") + 1)


def parse_counts(lines: DataFrame) -> DataFrame:
    """Frequency-file lines to ``count_file, line_no, value, n``; malformed lines dropped.

    A line is stripped of one CR and of spaces and tabs at both ends, then split
    at its first TAB; the count must be an optional sign and digits that fit a
    bigint. Negative counts are valid.
    """
    s = strip_blanks(strip_cr("line"))
    value = F.substring_index(s, "\t", 1)
    count = F.substring(s, F.length(value) + 2, 1 << 30)
    n = F.when(count.rlike(COUNT_DIGITS), count.try_cast("bigint"))
    return (
        lines.select("count_file", "line_no", F.instr(s, "\t").alias("_tab"), value.alias("value"), n.alias("n"))
        .where((F.col("_tab") > 0) & (F.col("value") != "") & F.col("n").isNotNull())
        .drop("_tab")
    )


def merge_counts(parsed: DataFrame) -> DataFrame:
    """Sum of partial counts per value: ``value, n``."""
    return parsed.groupBy("value").agg(F.sum("n").cast("long").alias("n"))


def top_values(values: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty values: ``rank, value, est``.

    Counts are exact (a partial aggregate per task, then a per-task top-k
    merged on the driver), so they meet any count-error bound.
    """
    counts = value_counts(values)
    top = counts.orderBy(F.col("n").desc(), F.col("value").asc()).limit(k)
    rows = top.collect()
    spark = values.sparkSession
    return spark.createDataFrame(
        [(i + 1, r["value"], r["n"]) for i, r in enumerate(rows)], "rank int, value string, est bigint"
    )
