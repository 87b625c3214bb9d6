"""Global order without a single-task window.

``row_number()`` or a running ``sum`` over a window with no PARTITION BY moves
every row into one task. These helpers give the same answers with the work
spread out: range-partition by the order, write that layout once so every
later pass sees the same partitions even after a lost executor, count or sum
each partition (one small row per partition), and add the totals of the
partitions before it.

Inputs are first written once as Parquet in the shared folder, so their row
count comes from file metadata. Up to ``SINGLE_TASK_ROWS`` rows (a proven
bound, like a broadcast threshold) one ordered window does the work: a
micro-batch of a few seconds or a few thousand names should not pay for
sampling and offsets. Above it the work is distributed as described.

The order must be total (no ties), or the numbering of tied rows is arbitrary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweave.session import materialize

# Rows one task numbers or sums in order without the distributed path.
SINGLE_TASK_ROWS = 200_000

_PART = "_fw_part"
_ROW = "_fw_row"


def _ranged(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    laid_out = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    # The range bounds come from sampling and the row ids from task order, so
    # pin them once; every pass below reads the same rows.
    return materialize(laid_out, "ordered")


def _staged(df: DataFrame, single_task_rows: int) -> tuple[DataFrame, bool]:
    staged = materialize(df, "to_order")
    return staged, staged.count() <= single_task_rows


def dense_index(
    df: DataFrame, order: Sequence[str | Column], name: str = "id", single_task_rows: int = SINGLE_TASK_ROWS
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in ``order`` across the whole DataFrame."""
    staged, small = _staged(df, single_task_rows)
    if small:
        return staged.withColumn(name, F.row_number().over(Window.orderBy(*order)) - 1)
    ranged = _ranged(staged, order)
    sizes = ranged.groupBy(_PART).agg(F.min(_ROW).alias("_fw_first"), F.count(F.lit(1)).alias("_fw_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the number of partitions bounds this side.
    offsets = sizes.select(_PART, "_fw_first", F.coalesce(F.sum("_fw_n").over(before), F.lit(0)).alias("_fw_off"))
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col("_fw_off") + F.col(_ROW) - F.col("_fw_first"))
        .drop(_PART, _ROW, "_fw_first", "_fw_off")
    )


def running_sums(
    df: DataFrame,
    order: Sequence[str | Column],
    columns: Sequence[str],
    prefix: str = "running_",
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add ``prefix + c``: the sum of ``c`` over all rows up to this one in ``order``."""
    staged, small = _staged(df, single_task_rows)
    if small:
        upto = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = staged
        for c in columns:
            out = out.withColumn(prefix + c, F.sum(c).over(upto))
        return out
    ranged = _ranged(staged, order)
    sums = ranged.groupBy(_PART).agg(*[F.sum(c).alias(c) for c in columns])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(_PART, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_fw_off_{c}") for c in columns])
    within = Window.partitionBy(_PART).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), _PART)
    for c in columns:
        out = out.withColumn(prefix + c, F.col(f"_fw_off_{c}") + F.sum(c).over(within))
    return out.drop(_PART, _ROW, *[f"_fw_off_{c}" for c in columns])
