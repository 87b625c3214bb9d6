"""Tagged profile feeds: lines to records, attributes, keys and wide rows.

A feed is a sequence of lines. A line that is exactly ``|R||L|`` is a marker;
markers cut a file into records. An attribute line is ``name||value|L|``.
The input is a table of lines with ``feed_file``, ``line_no`` and ``line``.

Grouping lines into records needs, for every line, the last marker at or
before it in its file. A window over a whole file would put a file (possibly
a third of all rows) into one task, so files are cut into buckets of
``bucket_lines`` lines. A line before the first marker of its bucket goes to
the earlier bucket in which its record starts, told by a small table with the
first marker of each bucket. So records are whole where a window finds their
markers, and are put together there without moving the lines again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.functions.text import (
    attribute_name,
    attribute_value,
    is_attribute_line,
    is_marker,
    strip_cr,
)
from feedweave.operators.joins import checked_join
from feedweave.operators.ordering import dense_index
from feedweave.session import materialize

# Lines per bucket when finding record boundaries: bounds the rows one
# window task sorts (about 25-50 MB of feed text).
DEFAULT_BUCKET_LINES = 1 << 18

# The wide profile table: (attribute name in the feed, column name). Names that
# are not valid column identifiers get a column name of their own.
ATTRIBUTE_COLUMNS: list[tuple[str, str]] = [
    ("userid", "userid"),
    ("age", "age"),
    ("dob_day", "dob_day"),
    ("dob_year", "dob_year"),
    ("dob_month", "dob_month"),
    ("gender", "gender"),
    ("tenure", "tenure"),
    ("friend_count", "friend_count"),
    ("friendships_initiated", "friendships_initiated"),
    ("likes", "likes"),
    ("likes_received", "likes_received"),
    ("mobile_likes", "mobile_likes"),
    ("mobile_likes_received", "mobile_likes_received"),
    ("www_likes", "www_likes"),
    ("www_likes_received", "www_likes_received"),
    ("user_name", "user_name"),
    ("tag", "tag"),
    ("first-name", "first_name"),
    ("city", "city"),
    ("2fa", "a_2fa"),
    ("about", "about"),
]
WIDE_COLUMNS = [c for _, c in ATTRIBUTE_COLUMNS]


def _record_starts(lines: DataFrame, bucket_lines: int) -> DataFrame:
    """Lines with ``text`` (one CR dropped), ``record_start`` and ``start_bucket``.

    ``record_start`` is the line number of the marker that opens the line's
    record, or 0 before the first marker of a file; ``start_bucket`` is the
    bucket of that marker.
    """
    t = lines.select(
        "feed_file",
        "line_no",
        strip_cr("line").alias("text"),
        F.greatest(F.floor((F.col("line_no") - 1) / F.lit(bucket_lines)), F.lit(0)).alias("_bucket"),
    )
    marker_no = F.when(is_marker("text"), F.col("line_no"))
    # At most one row per ``bucket_lines`` lines, few enough for every task. Nothing comes before a
    # file's first bucket, so files of one bucket have none.
    firsts = t.where(F.col("line_no") > bucket_lines).groupBy("feed_file", "_bucket").agg(F.min(marker_no).alias("_first"))
    earlier = Window.partitionBy("feed_file").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.max(F.when(F.col("_first").isNotNull(), F.col("_bucket"))).over(earlier)
    firsts = firsts.withColumn("_open", F.coalesce(open_before, F.lit(0)))
    continued = F.coalesce(F.col("line_no") < F.col("_first"), F.col("_open").isNotNull())
    in_bucket = Window.partitionBy("feed_file", "start_bucket").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        t.join(F.broadcast(firsts), ["feed_file", "_bucket"], "left")
        .select("feed_file", "line_no", "text", F.when(continued, F.col("_open")).otherwise(F.col("_bucket")).alias("start_bucket"))
        .withColumn("record_start", F.coalesce(F.max(marker_no).over(in_bucket), F.lit(0)))
    )


def feed_records(lines: DataFrame, keep_lines: bool = False, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """One row per record: ``feed_file``, ``first_line``, ``attrs`` (and ``lines``).

    ``first_line`` is the line number of the record's first attribute line;
    records without attribute lines are dropped. ``attrs`` holds the
    (name, value) pairs in line order, repeats kept. With ``keep_lines`` the
    record's non-marker lines, junk and blanks included, come too.
    """
    if not keep_lines:
        # Only markers and attribute lines matter; drop the rest before any shuffle.
        text = strip_cr("line")
        lines = lines.where(is_marker(text) | is_attribute_line(text))
    t = _record_starts(lines, bucket_lines).where(~is_marker("text"))
    attr = is_attribute_line("text")
    entry = F.when(attr, F.struct(F.col("line_no"), attribute_name("text").alias("name"), attribute_value("text").alias("value")))
    aggs = [
        F.min(F.when(attr, F.col("line_no"))).alias("first_line"),
        F.array_sort(F.collect_list(entry)).alias("_attrs"),
    ]
    if keep_lines:
        aggs.append(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_lines"))
    grouped = t.groupBy("feed_file", "start_bucket", "record_start").agg(*aggs).where(F.col("first_line").isNotNull())
    cols = [
        "feed_file",
        F.col("first_line").cast("int").alias("first_line"),
        F.transform("_attrs", lambda a: F.struct(a["name"].alias("name"), a["value"].alias("value"))).alias("attrs"),
    ]
    if keep_lines:
        cols.append(F.transform("_lines", lambda x: x["text"]).alias("lines"))
    return grouped.select(*cols)


def feed_scan(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Records with their raw non-marker lines: ``feed_file, first_line, lines``."""
    return feed_records(lines, keep_lines=True, bucket_lines=bucket_lines).select("feed_file", "first_line", "lines")


def parse_attrs(lines_col: str = "lines"):
    """Attribute pairs of an array of record lines, other lines skipped."""
    return F.transform(
        F.filter(lines_col, is_attribute_line),
        lambda x: F.struct(attribute_name(x).alias("name"), attribute_value(x).alias("value")),
    )


def to_records(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows as ordered (name, value) pairs, ready to be written as a feed.

    One pair per non-NULL column of ``columns``, in that order, values as
    text (integers in plain decimal); ``keep`` columns are carried as they are.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(*keep, F.filter(pairs, lambda p: p["value"].isNotNull()).alias("attrs"))


def first_value(attrs: str, name: str):
    """Value of the first attribute called ``name`` (exact case), else NULL."""
    return F.try_element_at(F.filter(attrs, lambda a: a["name"] == F.lit(name)), F.lit(1))["value"]


def with_key(records: DataFrame, key_attribute: str = "userid") -> DataFrame:
    """Add ``key``: the first value of ``key_attribute``; NULL when absent."""
    return records.withColumn("key", first_value("attrs", key_attribute))


def drop_keyless(records: DataFrame) -> DataFrame:
    return records.where(F.col("key").isNotNull())


def collapsed(attrs: str = "attrs"):
    """Distinct names in first-seen order, each with its values joined by ','."""
    return F.transform(
        F.array_distinct(F.col(attrs)["name"]),
        lambda n: F.struct(
            n.alias("name"),
            F.array_join(F.transform(F.filter(attrs, lambda a: a["name"] == n), lambda a: a["value"]), ",").alias("value"),
        ),
    )


def collapse_multivalues(records: DataFrame) -> DataFrame:
    """One row per record and distinct name, values joined with ','."""
    return records.select(
        "feed_file", "first_line", F.posexplode(collapsed("attrs")).alias("name_pos", "nv")
    ).select("feed_file", "first_line", F.col("nv.name").alias("name"), F.col("name_pos").cast("int"), F.col("nv.value").alias("value"))


def wide_columns(m: str = "_m", columns: Sequence[tuple[str, str]] = ATTRIBUTE_COLUMNS):
    """Column expressions of the wide table over a collapsed map column ``m``.

    Each known column holds the name's values joined by ',' or '' when the
    record lacks it; ``extra`` maps every other name to its joined value.
    """
    known = F.array(*[F.lit(n) for n, _ in columns])
    cols = [F.coalesce(F.try_element_at(m, F.lit(n)), F.lit("")).alias(c) for n, c in columns]
    cols.append(F.map_filter(m, lambda k, _v: ~F.array_contains(known, k)).alias("extra"))
    return cols


def with_collapsed_map(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` plus ``_m``: each name of the record mapped to its joined values.

    The map is built once per record in its own projection; the optimizer does
    not inline an expensive expression that later columns use many times.
    """
    return records.select(*keep, F.map_from_entries(collapsed("attrs")).alias("_m"))


def widen(records: DataFrame, keep: Sequence[str] = ("feed_file", "first_line")) -> DataFrame:
    """One wide row per record; records sharing a key stay separate rows."""
    return with_collapsed_map(records, keep).select(*keep, *wide_columns("_m"))


def with_write_order(records: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Add ``landed_at`` of each record's file; write order is (landed_at, feed_file, first_line)."""
    files = feed_files.select(F.col("file_name").alias("feed_file"), "landed_at")
    return checked_join(records, files, "feed_file", "left")


WRITE_ORDER = ["landed_at", "feed_file", "first_line"]


def attribute_names(records: DataFrame) -> DataFrame:
    """Every distinct attribute name, as ``name``."""
    return records.select(F.explode("attrs.name").alias("name")).distinct()


def check_case_collisions(names: DataFrame, column: str = "name", limit: int = 20) -> None:
    """Fail when two distinct names differ only in case; they cannot share a table."""
    clashes = (
        names.groupBy(F.lower(column).alias("folded"))
        .agg(F.array_sort(F.collect_set(column)).alias("names"))
        .where(F.size("names") > 1)
        .limit(limit)
        .collect()
    )
    if clashes:
        shown = "; ".join(", ".join(r["names"]) for r in clashes)
        raise ValueError(f"attribute names differ only in case: {shown}")


def first_seen_names(records: DataFrame, feed_files: DataFrame) -> DataFrame:
    """``name, first_seen``: each distinct attribute name and where it first occurs in write order."""
    ordered = with_write_order(records, feed_files)
    return (
        ordered.select(*WRITE_ORDER, F.posexplode("attrs").alias("pos", "a"))
        .groupBy(F.col("a.name").alias("name"))
        .agg(F.min(F.struct(*WRITE_ORDER, "pos")).alias("first_seen"))
    )


def column_names(records: DataFrame, feed_files: DataFrame, limit: int) -> list[str]:
    """Discovered names in first-seen order, collected (column names are metadata).

    Fails when there are more than ``limit`` names or names differ only in case.
    """
    rows = first_seen_names(records, feed_files).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} distinct attribute names; refusing to widen")
    folded: dict[str, list[str]] = {}
    for r in rows:
        folded.setdefault(r["name"].lower(), []).append(r["name"])
    clashes = [sorted(v) for v in folded.values() if len(v) > 1]
    if clashes:
        raise ValueError("attribute names differ only in case: " + "; ".join(", ".join(c) for c in clashes))
    # Spark's order: NULL fields (a file missing from feed_files) sort first.
    return [r["name"] for r in sorted(rows, key=lambda r: tuple((v is not None, v) for v in r["first_seen"]))]


def discover_columns(records: DataFrame, feed_files: DataFrame, check_case: bool = True) -> DataFrame:
    """Every distinct attribute name with ``position``: rank of its first occurrence.

    Records are taken in write order and attributes by position in a record.
    """
    # One row per distinct name, written once: the case check and the numbering both read it.
    seen = materialize(first_seen_names(records, feed_files), "attribute_names")
    if check_case:
        check_case_collisions(seen)
    return dense_index(seen, ["first_seen"], "position").select("name", F.col("position").cast("int"))


def attribute_coverage(records: DataFrame) -> DataFrame:
    """Per name: records holding it, records repeating it, and attribute lines."""
    per_record = F.transform(
        F.array_distinct(F.col("attrs")["name"]),
        lambda n: F.struct(n.alias("name"), F.size(F.filter("attrs", lambda a: a["name"] == n)).alias("k")),
    )
    return (
        records.select(F.explode(per_record).alias("nk"))
        .groupBy(F.col("nk.name").alias("name"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("nk.k") >= 2).alias("repeated"),
            F.sum("nk.k").cast("long").alias("occurrences"),
        )
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every line that is neither a marker nor an attribute line, with a reason."""
    from feedweave.functions.text import EMPTY_VALUE_LINE

    t = lines.select("feed_file", "line_no", strip_cr("line").alias("line"))
    reason = (
        F.when(F.col("line").rlike(r"\A[ \t]*\z"), F.lit("blank"))
        .when(F.col("line").rlike(EMPTY_VALUE_LINE), F.lit("empty_value"))
        .otherwise(F.lit("bad_line"))
    )
    return t.where(~is_marker("line") & ~is_attribute_line("line")).withColumn("reason", reason)
