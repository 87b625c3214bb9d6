"""Prefix graphs of name patterns.

A pattern such as 'Ada Ray Lin' has the cumulative prefixes 'Ada', 'Ada Ray'
and 'Ada Ray Lin'. The distinct prefixes of all patterns are the nodes; each
pattern links its prefixes in a chain. Node ids follow first-seen order
(patterns by first line, then prefix length) and are assigned with the
distributed numbering of ``ordering.dense_index``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.functions.text import cumulative_prefixes
from feedweave.operators.ordering import dense_index


def normalize_patterns(parsed: DataFrame) -> DataFrame:
    """``pattern, n, ord`` from parsed frequency lines (``count_file, line_no, value, n``).

    The first ' .' of a value is removed; a repeated pattern keeps the count of
    its last line (not the sum), and ``ord`` ranks patterns by their first line.
    """
    line_order = F.struct("count_file", "line_no")
    patterns = parsed.select(
        F.regexp_replace("value", r"(?s)\A(.*?) \.", "$1").alias("pattern"), "n", line_order.alias("_at")
    )
    merged = patterns.groupBy("pattern").agg(F.max_by("n", "_at").alias("n"), F.min("_at").alias("_first"))
    return dense_index(merged, ["_first"], "ord").select("pattern", "n", "ord")


def token_prefixes(patterns: DataFrame) -> DataFrame:
    return patterns.select("pattern", cumulative_prefixes("pattern").alias("prefixes"))


def prefix_rows(patterns: DataFrame) -> DataFrame:
    """One row per pattern and prefix: ``pattern, n, ord, prefix, depth`` (depth from 1)."""
    return patterns.select(
        "pattern", "n", "ord", F.posexplode(cumulative_prefixes("pattern")).alias("_i", "prefix")
    ).select("pattern", "n", "ord", "prefix", (F.col("_i") + 1).cast("int").alias("depth"))


def graph_nodes(patterns: DataFrame) -> DataFrame:
    """Distinct prefixes with ``depth`` (number of tokens)."""
    return prefix_rows(patterns).groupBy("prefix").agg(F.min("depth").alias("depth"))


def node_ids(patterns: DataFrame) -> DataFrame:
    """``prefix, id``: ids 0, 1, 2, ... in first-seen order."""
    first = prefix_rows(patterns).groupBy("prefix").agg(F.min(F.struct("ord", "depth")).alias("_first"))
    return dense_index(first, ["_first"], "id").select("prefix", "id")


def node_labels(ids: DataFrame, patterns: DataFrame) -> DataFrame:
    """``id, prefix, label``: 'prefix:n' when the prefix is itself a pattern, else the prefix."""
    whole = patterns.select(F.col("pattern").alias("prefix"), "n")
    return ids.join(whole, "prefix", "left").select(
        "id",
        "prefix",
        F.when(F.col("n").isNotNull(), F.concat_ws(":", "prefix", F.col("n").cast("string")))
        .otherwise(F.col("prefix"))
        .alias("label"),
    )


def graph_edges(patterns: DataFrame) -> DataFrame:
    """``pattern, step, src_prefix, dst_prefix``: one edge per consecutive prefix pair.

    Edges are not made distinct: shared stems give parallel edges.
    """
    p = F.col("_p")
    pairs = F.arrays_zip(F.slice(p, 1, F.size(p) - 1).alias("src"), F.slice(p, 2, F.size(p) - 1).alias("dst"))
    return (
        patterns.select("pattern", cumulative_prefixes("pattern").alias("_p"))
        .where(F.size("_p") > 1)
        .select("pattern", F.posexplode(pairs).alias("_j", "e"))
        .select(
            "pattern",
            (F.col("_j") + 1).cast("int").alias("step"),
            F.col("e.src").alias("src_prefix"),
            F.col("e.dst").alias("dst_prefix"),
        )
    )


def edge_ids(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Edges with both endpoints replaced by node ids."""
    src = ids.select(F.col("prefix").alias("src_prefix"), F.col("id").alias("src"))
    dst = ids.select(F.col("prefix").alias("dst_prefix"), F.col("id").alias("dst"))
    return edges.join(src, "src_prefix").join(dst, "dst_prefix").select("pattern", "step", "src", "dst")


def subtree_totals(patterns: DataFrame) -> DataFrame:
    """Per prefix node: patterns that start with it (whole tokens) and the sum of their counts."""
    return (
        prefix_rows(patterns)
        .groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("patterns"), F.sum("n").cast("long").alias("total"))
    )
