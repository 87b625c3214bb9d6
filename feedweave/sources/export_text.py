"""Raw profile export files: headerless, tab-separated, CR, LF or CRLF line ends.

``read_export_files`` turns the files into the same line table the export
jobs read (``export_file, line_no, line``), so ``typed_profiles`` and the
checks apply to landed files and to the table alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.sources.tables import read_lines_in_order


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the export files under ``path``, numbered from 1 within each file.

    Spark's default line reading splits at CR, LF and CRLF, so files written
    with any of those line ends give the same lines.
    """
    lines = read_lines_in_order(spark, path, line_sep=None)
    first = lines.groupBy("file").agg(F.min("row_no").alias("_first"))
    return lines.join(first, "file").select(
        F.col("file").alias("export_file"),
        (F.col("row_no") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )
