"""Tagged feed text files: writing records out and reading raw files back.

Written feeds put a marker line before every record, then one line per
attribute. Each record is written as one block of lines, so records never
interleave and part files can be written by many tasks at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.functions.text import MARKER, attribute_line, fail_on_line_terminator


def feed_rows(records: DataFrame, keys: list[str], attrs: str = "attrs", what: str = "feed") -> DataFrame:
    """Feed lines of each record: ``pos`` 0 is the marker, ``pos`` k the k-th attribute.

    A value holding a line terminator fails the job instead of being lost.
    """
    marker = records.select(*keys, F.lit(0).alias("pos"), F.lit(MARKER).alias("line"))
    body = records.select(*keys, F.posexplode(attrs).alias("i", "a")).select(
        *keys,
        (F.col("i") + 1).cast("int").alias("pos"),
        attribute_line(F.col("a.name"), fail_on_line_terminator(F.col("a.value"), what)).alias("line"),
    )
    return marker.unionByName(body)


def feed_blocks(records: DataFrame, attrs: str = "attrs", what: str = "feed") -> DataFrame:
    """One text block per record: the marker line and its attribute lines, LF-joined."""
    lines = F.transform(attrs, lambda a: attribute_line(a["name"], fail_on_line_terminator(a["value"], what)))
    return records.select(F.array_join(F.concat(F.array(F.lit(MARKER)), lines), "\n").alias("block"))


def write_feed(records: DataFrame, path: str, attrs: str = "attrs") -> None:
    """Write records as feed text part files under ``path``."""
    feed_blocks(records, attrs).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed files as a line table (``feed_file``, ``line_no``, ``line``).

    Line numbers are restored from split offsets (see ``read_lines_in_order``),
    so the result feeds ``feed_records`` like a landed feed table. A CR at a line's end is kept.
    """
    from feedweave.sources.tables import read_lines_in_order

    lines = read_lines_in_order(spark, path)
    first = lines.groupBy("file").agg(F.min("row_no").alias("_first"))
    return lines.join(first, "file").select(
        F.col("file").alias("feed_file"),
        (F.col("row_no") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )
