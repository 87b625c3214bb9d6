"""Histograms with every bin present, computed with one partial aggregate.

Counting happens per bin with map-side combining, so the shuffle carries at
most one row per bin per task. The full set of bins comes from a generated
range (or, per group, from ``explode(sequence(...))`` over the few distinct
groups) left-joined to the counts, so empty bins appear with ``n = 0``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_width(
    df: DataFrame, column: str, width: int, lo: int, hi: int, by: Sequence[str] = ()
) -> DataFrame:
    """Bins ``[lo + b*width, lo + (b+1)*width)`` up to ``hi``; the last bin also holds ``hi``.

    Values that are NULL or outside ``[lo, hi]`` are dropped, not clamped.
    Output: ``*by, bin, lo, hi, n``.
    """
    nbins = max(1, -(-(hi - lo) // width))
    x = F.col(column)
    binned = df.where(x.between(lo, hi)).select(
        *by, F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(nbins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    if by:
        known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in by])
        groups = df.select(*by).where(known).distinct()
        grid = groups.select(*by, F.explode(F.sequence(F.lit(0), F.lit(nbins - 1))).alias("bin"))
    else:
        grid = spark.range(nbins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, [*by, "bin"], "left")
        .select(
            *by,
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).cast("int").alias("lo"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).cast("int").alias("hi"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
    )


def equal_bins(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """``bins`` equal bins over the data's range; the last bin also holds the maximum.

    Constant input gives one bin ``[v, v]``; no values give no rows. Bin
    membership uses exact integer arithmetic for integer columns.
    """
    x = F.col(column)
    values = df.where(x.isNotNull()).select(x.alias("x"))
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if stats is None or stats["lo"] is None:
        return df.sparkSession.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo0, hi0 = stats["lo"], stats["hi"]
    spark = df.sparkSession
    if lo0 == hi0:
        return values.agg(
            F.lit(0).alias("bin"), F.lit(float(lo0)).alias("lo"), F.lit(float(hi0)).alias("hi"), F.count(F.lit(1)).alias("n")
        )
    span = hi0 - lo0
    # Widened before multiplying so large integers cannot overflow (ANSI mode raises).
    offset = F.col("x").cast("double" if isinstance(lo0, float) else "bigint") - F.lit(lo0)
    b = F.least(F.floor(offset * F.lit(bins) / F.lit(span)), F.lit(bins - 1)).cast("int")
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    width = span / bins
    return (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(float(lo0)) + F.col("bin") * F.lit(width)).cast("double").alias("lo"),
            (F.lit(float(lo0)) + (F.col("bin") + 1) * F.lit(width)).cast("double").alias("hi"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
    )
