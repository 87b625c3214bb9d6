"""Delimited text: pipe-separated exports, raw CSV, inferred TSV, frequency files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.functions.text import quote_cell

# Writer option that stops Hadoop's committer from adding a _SUCCESS file, so
# a single-file export folder holds exactly one data file.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def delimited_line(cells: Sequence[Column], sep: str = "|") -> Column:
    """Cells joined by ``sep``, each quoted only where needed."""
    return F.concat_ws(sep, *[quote_cell(F.coalesce(c, F.lit("")), sep) for c in cells])


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row as part files, one folder, no header."""
    lines.select(column).write.mode("errorifexists").option("lineSep", "\n").text(path)


def export_single(lines: DataFrame, header: str, path: str, column: str = "line") -> None:
    """Replace ``path`` with a folder holding one file: ``header`` then every line.

    The lines are computed in parallel and staged as Parquet; one task then
    puts the header before them and writes the file. A single file still means a single writing task;
    prefer the part files of ``write_lines`` for large exports.
    """
    from feedweave.session import materialize

    spark = lines.sparkSession
    body = materialize(lines.select(F.col(column).alias("line")), "export_lines")
    head = spark.createDataFrame([(0, header)], "place int, line string")
    (
        head.union(body.select(F.lit(1), "line"))
        .coalesce(1)
        .sortWithinPartitions("place")
        .select("line")
        .write.mode("overwrite")
        .options(**NO_SUCCESS_MARKER)
        .option("lineSep", "\n")
        .text(path)
    )


def read_pipe_table(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read a delimited export with a header line; every cell a string, '' for empty.

    Quoted cells may hold the separator, quotes and line breaks.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def read_raw(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Rows of a delimited file with no schema: ``row_no`` and ``fields``.

    The header, if any, is data (row 0). Fields are split at every separator
    with no quoting and no trimming, so every row keeps all of its fields.
    """
    from feedweave.sources.tables import read_lines_in_order

    lines = read_lines_in_order(spark, path)
    return lines.select(
        F.col("row_no").cast("long"),
        F.split(F.regexp_replace("line", r"\r\z", ""), _literal_regex(sep), -1).alias("fields"),
    )


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated file with a header: names from the header, inferred types, 'NA' as missing."""
    return spark.read.csv(path, sep="\t", header=True, inferSchema=True, nullValue="NA")


def describe_columns(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, name, type) of each column."""
    return [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def _literal_regex(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in s)


def counts_lines(counts: DataFrame) -> DataFrame:
    """Frequency file lines: value, TAB, count in decimal."""
    return counts.select("value", F.concat_ws("\t", "value", F.col("n").cast("string")).alias("line"))


def write_counts(counts: DataFrame, path: str) -> None:
    """Write ``value<TAB>n`` lines sorted by value as ordered part files."""
    counts_lines(counts).orderBy("value").select("line").write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a frequency file as (count_file, line_no, line) for ``parse_counts``."""
    from feedweave.sources.tables import read_lines_in_order

    return read_lines_in_order(spark, path).select(
        F.col("file").alias("count_file"), (F.col("row_no") + 1).cast("int").alias("line_no"), "line"
    )
