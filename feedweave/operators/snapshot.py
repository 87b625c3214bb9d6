"""Keyed snapshots: one row per key, the last record written wins.

Later exports overwrite earlier ones, so a key's row is taken whole from its
last record in write order. ``max_by`` keeps one candidate per key in each
task before the shuffle, so a key holding a third of all records costs one
row per task, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.operators.records import ATTRIBUTE_COLUMNS, WIDE_COLUMNS, WRITE_ORDER

# Columns of the snapshot table, in order.
SNAPSHOT_COLUMNS = ["key", *WIDE_COLUMNS, "extra"]
# Write-order columns kept in the stored snapshot so later loads can merge.
ORDER_COLUMNS = ["_landed_at", "_feed_file", "_first_line"]


def latest_per_key(
    rows: DataFrame, payload: Sequence[str], key: str = "key", order: Sequence[str] = WRITE_ORDER
) -> DataFrame:
    """One row per distinct ``key``: ``payload`` of the row that is last in ``order``."""
    winner = F.max_by(F.struct(*payload), F.struct(*order)).alias("_w")
    return rows.groupBy(key).agg(winner).select(key, *[F.col(f"_w.{c}").alias(c) for c in payload])


def snapshot_rows(wide: DataFrame) -> DataFrame:
    """Snapshot rows from keyed wide rows that carry ``landed_at, feed_file, first_line``.

    Keeps the write order of each winner in hidden columns for incremental loads.
    """
    staged = wide.where(F.col("key").isNotNull() & (F.col("key") != "")).select(
        "key",
        *WIDE_COLUMNS,
        "extra",
        F.col("landed_at").alias("_landed_at"),
        F.col("feed_file").alias("_feed_file"),
        F.col("first_line").alias("_first_line"),
    )
    return latest_per_key(staged, [*WIDE_COLUMNS, "extra", *ORDER_COLUMNS], order=ORDER_COLUMNS)


def attribute_names(snapshot: DataFrame) -> DataFrame:
    """Every distinct attribute name that a snapshot row holds a value for, as ``name``."""
    known = F.array_compact(F.array(*[F.when(F.col(c) != "", F.lit(n)) for n, c in ATTRIBUTE_COLUMNS]))
    return snapshot.select(F.explode(F.concat(known, F.map_keys("extra"))).alias("name")).distinct()


def merge_snapshot(current: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two stored snapshots (with order columns): per key the later row wins.

    Applying the same rows again leaves the result unchanged.
    """
    payload = [*WIDE_COLUMNS, "extra", *ORDER_COLUMNS]
    both = current.select("key", *payload).unionByName(newer.select("key", *payload))
    return latest_per_key(both, payload, order=ORDER_COLUMNS)


def public_view(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(*SNAPSHOT_COLUMNS)
