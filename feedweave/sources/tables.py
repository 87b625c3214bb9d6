"""Reading the landed input tables of a folder.

Each input is one Parquet table named after its content: ``profile_feed``,
``feed_files``, ``profile_export``, ``name_counts``, ``like_log`` and
``handle_profiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.operators.ordering import dense_index


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines_in_order(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """Text lines of the files under ``path`` with ``file`` and 0-based ``row_no``.

    Splits of a file are read in parallel; the order within a file is restored
    from each split's start offset and the row order inside the split.
    ``line_sep=None`` accepts CR, LF and CRLF line ends.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    raw = reader.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    return dense_index(raw, ["file", "_start", "_seq"], "row_no").select("file", "row_no", "line")
