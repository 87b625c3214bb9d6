"""Feed jobs: raw feed lines to stored records, wide rows, exports and the snapshot.

Every public function taking ``(spark, folder)`` reads the landed tables of
``folder`` and returns its result as a DataFrame. Jobs that write (stores,
exports, tables) write under the session's shared folder and return what was
written, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.operators import records as rec
from feedweave.operators.joins import checked_join
from feedweave.operators import snapshot as snap
from feedweave.session import materialize, run_dir
from feedweave.sources.catalog import replace_table
from feedweave.sources.delimited import delimited_line, export_single, read_pipe_table, write_lines
from feedweave.sources.feed_text import feed_rows, write_feed
from feedweave.sources.tables import read_lines_in_order, read_table

SNAPSHOT_TABLE = "profile_snapshot"
# Largest number of distinct attribute names an export may have as columns.
MAX_EXPORT_COLUMNS = 10_000
# New files whose names are given to the scan as a filter; more are joined.
FILTERED_FILES = 1000

KEYED_RECORD_COLUMNS = ["feed_file", "first_line", "key", "attrs"]


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_feed")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files")


# Records ---------------------------------------------------------------------------


def keyed_records(lines: DataFrame, key_attribute: str = "userid") -> DataFrame:
    """Records with a key, keyless ones dropped: ``feed_file, first_line, key, attrs``."""
    return rec.drop_keyless(rec.with_key(rec.feed_records(lines), key_attribute)).select(*KEYED_RECORD_COLUMNS)


def save_records(records: DataFrame, path: str) -> None:
    records.write.mode("errorifexists").parquet(path)


def load_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*KEYED_RECORD_COLUMNS)


def feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    return rec.feed_scan(_feed(spark, folder))


def feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    return rec.feed_records(_feed(spark, folder))


def record_key(spark: SparkSession, folder: str) -> DataFrame:
    return rec.with_key(rec.feed_records(_feed(spark, folder))).select("feed_file", "first_line", "key")


def drop_keyless(spark: SparkSession, folder: str) -> DataFrame:
    keyed = rec.with_key(rec.feed_records(_feed(spark, folder)))
    return rec.drop_keyless(keyed).select("feed_file", "first_line", "key")


def collapse_multivalues(spark: SparkSession, folder: str) -> DataFrame:
    return rec.collapse_multivalues(rec.feed_records(_feed(spark, folder)))


def attribute_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return rec.attribute_coverage(rec.feed_records(_feed(spark, folder)))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Junk feed lines with their reason, written to the ``feed_quarantine`` table."""
    replace_table(rec.quarantine_lines(_feed(spark, folder)), "feed_quarantine")
    return spark.table("feed_quarantine")


def feed_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every feed file into keyed records and store them for later jobs."""
    store = run_dir(spark, "records")
    save_records(keyed_records(_feed(spark, folder)), store)
    return load_records(spark, store)


def records_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store keyed records with their nested schema and reload them."""
    return feed_load_job(spark, folder)


def discover_columns(spark: SparkSession, folder: str) -> DataFrame:
    return rec.discover_columns(keyed_records(_feed(spark, folder)), _files(spark, folder))


def widen_records(spark: SparkSession, folder: str) -> DataFrame:
    return rec.widen(rec.feed_records(_feed(spark, folder)))


def filter_nonempty_key(spark: SparkSession, folder: str) -> DataFrame:
    wide = rec.widen(rec.feed_records(_feed(spark, folder)))
    return nonempty(wide, "userid").select("feed_file", "first_line", "userid")


def nonempty(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is neither NULL nor ''; a value of spaces is kept."""
    return df.where(F.col(key) != "")


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    ordered = rec.with_write_order(keyed_records(_feed(spark, folder)), _files(spark, folder))
    return snap.latest_per_key(ordered, ["feed_file", "first_line"], order=rec.WRITE_ORDER).select(
        "key", "feed_file", "first_line"
    )


def feed_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write parsed records as feed text; returns the feed lines of every record."""
    # The text files and the returned lines both read the records: parse them once.
    records = materialize(rec.feed_records(_feed(spark, folder)), "records")
    write_feed(records, run_dir(spark, "feed_write"))
    return feed_rows(records, ["feed_file", "first_line"])


# Export and snapshot --------------------------------------------------------------------


def export_columns(records: DataFrame, feed_files: DataFrame) -> list[str]:
    """Discovered attribute names in first-seen order (metadata, collected)."""
    return rec.column_names(records, feed_files, MAX_EXPORT_COLUMNS)


def pipe_lines(records: DataFrame, names: list[str], sep: str = "|") -> DataFrame:
    """One delimited line per record, cells in ``names`` order."""
    m = F.col("_m")
    cells = [F.coalesce(F.try_element_at(m, F.lit(n)), F.lit("")) for n in names]
    return rec.with_collapsed_map(records, ["feed_file", "first_line"]).select(
        "feed_file", "first_line", delimited_line(cells, sep).alias("line")
    )


def header_line(names: list[str], sep: str = "|") -> str:
    return sep.join(_quote_text(n, sep) for n in names)


def _quote_text(s: str, sep: str) -> str:
    if any(ch in s for ch in (sep, '"', "\r", "\n")):
        return '"' + s.replace('"', '""') + '"'
    return s


def pipe_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write keyed records as headerless pipe-separated part files."""
    records = materialize(keyed_records(_feed(spark, folder)), "records")
    names = export_columns(records, _files(spark, folder))
    lines = pipe_lines(records, names)
    write_lines(lines, run_dir(spark, "pipe_write"))
    return lines


def _export(spark: SparkSession, records: DataFrame, feed_files: DataFrame, path: str) -> list[str]:
    names = export_columns(records, feed_files)
    export_single(pipe_lines(records, names), header_line(names), path)
    return names


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a single-file export with ``is_header`` for its first line."""
    lines = read_lines_in_order(spark, path)
    return lines.select((F.col("row_no") == 0).alias("is_header"), "line")


def single_file_export(spark: SparkSession, folder: str) -> DataFrame:
    records = materialize(keyed_records(_feed(spark, folder)), "records")
    path = run_dir(spark, "export")
    _export(spark, records, _files(spark, folder), path)
    return read_export_lines(spark, path)


def staging_rows(export: DataFrame) -> DataFrame:
    """Wide rows of an export read as strings: known columns, '' when absent, and ``extra``."""
    present = set(export.columns)
    cols = [
        (F.col(f"`{n}`") if n in present else F.lit("")).alias(c) for n, c in rec.ATTRIBUTE_COLUMNS
    ]
    known = {n for n, _ in rec.ATTRIBUTE_COLUMNS}
    others = [n for n in export.columns if n not in known]
    if others:
        entries = F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"`{n}`").alias("value")) for n in others])
        extra = F.map_from_entries(F.filter(entries, lambda e: e["value"] != ""))
    else:
        extra = F.create_map().cast("map<string,string>")
    return export.select(*cols, extra.alias("extra"))


def pipe_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Expose the single-file export as an all-string staging view, header skipped."""
    records = materialize(keyed_records(_feed(spark, folder)), "records")
    path = run_dir(spark, "export")
    _export(spark, records, _files(spark, folder), path)
    staged = staging_rows(read_pipe_table(spark, path))
    staged.createOrReplaceTempView("profile_staging")
    return spark.table("profile_staging")


def load_snapshot(staged: DataFrame, table: str = SNAPSHOT_TABLE) -> DataFrame:
    """Rebuild ``table`` from staged keyed wide rows (with write order) and drop the staging view.

    The new table version is complete before the catalog switches to it.
    """
    spark = staged.sparkSession
    view = f"staging_{uuid.uuid4().hex}"
    staged.createOrReplaceTempView(view)
    try:
        replace_table(snap.snapshot_rows(spark.table(view)), table)
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(table)


def wide_keyed(records: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The last record of each key as a wide row with its write order.

    Only these records are widened. Names that differ only in case fail the job.
    """
    rec.check_case_collisions(rec.attribute_names(records))
    ordered = rec.with_write_order(records, feed_files)
    latest = snap.latest_per_key(ordered, ["attrs", *rec.WRITE_ORDER])
    return rec.widen(latest, keep=["key", *rec.WRITE_ORDER])


def records_to_table_from(
    records: DataFrame, feed_files: DataFrame, export_path: str | None, table: str | None
) -> DataFrame | None:
    """Discover columns, export the pipe file, rebuild the snapshot; either step may be skipped."""
    spark = records.sparkSession
    if export_path is not None:
        _export(spark, records, feed_files, export_path)
    if table is None:
        return None
    return snap.public_view(load_snapshot(wide_keyed(records, feed_files), table))


def snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    records = materialize(keyed_records(_feed(spark, folder)), "records")
    return snap.public_view(load_snapshot(wide_keyed(records, _files(spark, folder))))


def records_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """From stored records: export with header and rebuild the keyed snapshot."""
    store = run_dir(spark, "records")
    save_records(keyed_records(_feed(spark, folder)), store)
    stored = load_records(spark, store)
    return records_to_table_from(stored, _files(spark, folder), run_dir(spark, "export"), SNAPSHOT_TABLE)


def feed_to_table_from(
    lines: DataFrame,
    feed_files: DataFrame,
    key_attribute: str = "userid",
    export_path: str | None = None,
    table: str | None = SNAPSHOT_TABLE,
) -> DataFrame | None:
    """Raw feed lines to export and snapshot in one job; fails if no record has the key."""
    records = materialize(keyed_records(lines, key_attribute), "records")
    if records.limit(1).count() == 0:
        raise ValueError(f"no feed record holds the key attribute {key_attribute!r}; nothing written")
    return records_to_table_from(records, feed_files, export_path, table)


def feed_to_table(spark: SparkSession, folder: str) -> DataFrame:
    return feed_to_table_from(
        _feed(spark, folder), _files(spark, folder), "userid", run_dir(spark, "export"), SNAPSHOT_TABLE
    )


def tag_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Users per tag in the current profile state: ``tag, users``.

    Each key's last record (as in the snapshot) contributes its distinct tag
    values, taken from the attributes, so a tag holding ',' stays whole.
    """
    ordered = rec.with_write_order(keyed_records(_feed(spark, folder)), _files(spark, folder))
    latest = snap.latest_per_key(ordered, ["attrs"], order=rec.WRITE_ORDER)
    tags = F.array_distinct(F.transform(F.filter("attrs", lambda a: a["name"] == "tag"), lambda a: a["value"]))
    return latest.select(F.explode(tags).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("users"))


STALE_AFTER_DAYS = 1


def stale_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose current profile comes from an export older than the newest export day.

    ``key, feed_file, last_exported_on, days_behind``: the file of each key's
    last record, that file's export day and how many days it lags the newest
    export; keys at least ``STALE_AFTER_DAYS`` behind are listed, so the next
    export can be checked for users it should have refreshed.
    """
    files = _files(spark, folder)
    newest = files.agg(F.max("exported_on")).first()[0]
    if newest is None:
        return spark.createDataFrame([], "key string, feed_file string, last_exported_on date, days_behind int")
    ordered = rec.with_write_order(keyed_records(_feed(spark, folder)), files)
    latest = snap.latest_per_key(ordered, ["feed_file"], order=rec.WRITE_ORDER)
    exported = files.select(F.col("file_name").alias("feed_file"), F.col("exported_on").alias("last_exported_on"))
    behind = F.datediff(F.lit(newest), F.col("last_exported_on"))
    return (
        checked_join(latest, exported, "feed_file", "left")
        .select("key", "feed_file", "last_exported_on", behind.alias("days_behind"))
        .where(F.col("days_behind") >= STALE_AFTER_DAYS)
    )


# Incremental load ---------------------------------------------------------------------


def upsert_snapshot(
    spark: SparkSession,
    lines: DataFrame,
    feed_files: DataFrame,
    cutoff,
    table: str = SNAPSHOT_TABLE,
    applied_table: str | None = None,
) -> DataFrame:
    """Merge files landed at or after ``cutoff`` into the existing snapshot ``table``.

    Only those files are read. Files already listed in ``applied_table`` are
    skipped, so a rerun changes nothing; the result equals a full rebuild.
    """
    applied_table = applied_table or f"{table}_applied_files"
    new_files = feed_files.where(F.col("landed_at") >= F.lit(cutoff))
    if spark.catalog.tableExists(applied_table):
        new_files = new_files.join(spark.table(applied_table).select("file_name"), "file_name", "left_anti")
    new_files = materialize(new_files, "new_files")
    if new_files.isEmpty():
        return snap.public_view(spark.table(table))
    records = materialize(keyed_records(_lines_of(lines, new_files)), "records")
    current = spark.table(table)
    rec.check_case_collisions(rec.attribute_names(records).union(snap.attribute_names(current)).distinct())
    merged = snap.merge_snapshot(current, snap.snapshot_rows(wide_keyed(records, new_files)))
    replace_table(merged, table)
    done = new_files.select("file_name")
    if spark.catalog.tableExists(applied_table):
        done = spark.table(applied_table).select("file_name").unionByName(done).distinct()
    replace_table(done, applied_table)
    return snap.public_view(spark.table(table))


def _lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of some files. A Parquet scan skips what a filter by name rules out, but not what a join does."""
    names = [r["file_name"] for r in files.select("file_name").limit(FILTERED_FILES + 1).collect()]
    if len(names) <= FILTERED_FILES:
        return lines.where(F.col("feed_file").isin(names))
    return lines.join(files.select(F.col("file_name").alias("feed_file")), "feed_file", "left_semi")


def incremental_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the snapshot from files landed before a cutoff, then apply the rest."""
    lines, files = _feed(spark, folder), _files(spark, folder)
    cutoff = files.select(
        F.timestamp_micros(F.percentile_approx(F.unix_micros("landed_at"), 0.5).cast("long")).alias("c")
    ).first()["c"]
    table = f"{SNAPSHOT_TABLE}_incremental"
    early = files.where(F.col("landed_at") < F.lit(cutoff))
    base = materialize(keyed_records(_lines_of(lines, early)), "records")
    replace_table(snap.snapshot_rows(wide_keyed(base, early)), table)
    spark.sql(f"DROP TABLE IF EXISTS {table}_applied_files")
    return upsert_snapshot(spark, lines, files, cutoff, table)


# Reference SQL (DuckDB) ------------------------------------------------------------------

# Feed lines with their record (the last marker at or before them) and parsed attributes.
FEED_ATTRS_SQL = r"""
WITH l AS (
  SELECT feed_file, line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t
  FROM profile_feed
), m AS (
  SELECT feed_file, line_no, t,
         coalesce(max(CASE WHEN t = '|R||L|' THEN line_no END) OVER (
           PARTITION BY feed_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS rs,
         regexp_full_match(t, '(?s)[A-Za-z0-9_-]+\|\|.+\|L\|') AS is_attr
  FROM l
), a AS (
  SELECT feed_file, rs, line_no,
         regexp_extract(t, '(?s)^([A-Za-z0-9_-]+)\|\|(.+)\|L\|$', 1) AS name,
         regexp_extract(t, '(?s)^([A-Za-z0-9_-]+)\|\|(.+)\|L\|$', 2) AS value
  FROM m WHERE is_attr
), r AS (
  SELECT feed_file, rs, CAST(min(line_no) AS INTEGER) AS first_line,
         arg_min(value, line_no) FILTER (WHERE name = 'userid') AS key
  FROM a GROUP BY feed_file, rs
)
"""

FEED_SCAN_SQL = FEED_ATTRS_SQL + """
SELECT m.feed_file, r.first_line, list(m.t ORDER BY m.line_no) AS lines
FROM m JOIN r USING (feed_file, rs) WHERE m.t <> '|R||L|' GROUP BY m.feed_file, r.first_line
"""

FEED_PARSE_SQL = FEED_ATTRS_SQL + """
SELECT a.feed_file, r.first_line, list({'name': a.name, 'value': a.value} ORDER BY a.line_no) AS attrs
FROM a JOIN r USING (feed_file, rs) GROUP BY a.feed_file, r.first_line
"""

RECORD_KEY_SQL = FEED_ATTRS_SQL + "SELECT feed_file, first_line, key FROM r"

DROP_KEYLESS_SQL = FEED_ATTRS_SQL + "SELECT feed_file, first_line, key FROM r WHERE key IS NOT NULL"

LATEST_PER_KEY_SQL = FEED_ATTRS_SQL + """
SELECT r.key, arg_max(r.feed_file, (f.landed_at, r.feed_file, r.first_line)) AS feed_file,
       arg_max(r.first_line, (f.landed_at, r.feed_file, r.first_line)) AS first_line
FROM r LEFT JOIN feed_files f ON f.file_name = r.feed_file WHERE r.key IS NOT NULL GROUP BY r.key
"""

ATTRIBUTE_COVERAGE_SQL = FEED_ATTRS_SQL + """
, k AS (SELECT feed_file, rs, name, count(*) AS k FROM a GROUP BY feed_file, rs, name)
SELECT name, count(*) AS records, count(*) FILTER (WHERE k >= 2) AS repeated, CAST(sum(k) AS BIGINT) AS occurrences
FROM k GROUP BY name
"""

COLLAPSE_MULTIVALUES_SQL = FEED_ATTRS_SQL + """
, g AS (SELECT feed_file, rs, name, min(line_no) AS first_at, string_agg(value, ',' ORDER BY line_no) AS value
        FROM a GROUP BY feed_file, rs, name)
SELECT g.feed_file, r.first_line, g.name,
       CAST(row_number() OVER (PARTITION BY g.feed_file, g.rs ORDER BY g.first_at) - 1 AS INTEGER) AS name_pos, g.value
FROM g JOIN r USING (feed_file, rs)
"""

DISCOVER_COLUMNS_SQL = FEED_ATTRS_SQL + """
, s AS (SELECT a.name, min((f.landed_at, r.feed_file, r.first_line, a.line_no)) AS first_seen
        FROM a JOIN r USING (feed_file, rs) LEFT JOIN feed_files f ON f.file_name = r.feed_file
        WHERE r.key IS NOT NULL GROUP BY a.name)
SELECT name, CAST(row_number() OVER (ORDER BY first_seen) - 1 AS INTEGER) AS position FROM s
"""

TAG_FREQUENCY_SQL = FEED_ATTRS_SQL + """
, w AS (SELECT r.key, arg_max(r.rs, (f.landed_at, r.feed_file, r.first_line)) AS rs,
               arg_max(r.feed_file, (f.landed_at, r.feed_file, r.first_line)) AS feed_file
        FROM r LEFT JOIN feed_files f ON f.file_name = r.feed_file WHERE r.key IS NOT NULL GROUP BY r.key)
SELECT a.value AS tag, count(DISTINCT w.key) AS users
FROM w JOIN a USING (feed_file, rs) WHERE a.name = 'tag' GROUP BY a.value
"""

STALE_PROFILES_SQL = FEED_ATTRS_SQL + """
, w AS (SELECT r.key, arg_max(r.feed_file, (f.landed_at, r.feed_file, r.first_line)) AS feed_file
        FROM r LEFT JOIN feed_files f ON f.file_name = r.feed_file WHERE r.key IS NOT NULL GROUP BY r.key)
SELECT w.key, w.feed_file, f.exported_on AS last_exported_on,
       CAST(date_diff('day', f.exported_on, (SELECT max(exported_on) FROM feed_files)) AS INTEGER) AS days_behind
FROM w LEFT JOIN feed_files f ON f.file_name = w.feed_file
WHERE date_diff('day', f.exported_on, (SELECT max(exported_on) FROM feed_files)) >= 1
"""

FEED_QUARANTINE_SQL = r"""
WITH l AS (
  SELECT feed_file, line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS line
  FROM profile_feed
)
SELECT feed_file, line_no, line,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN regexp_full_match(line, '[A-Za-z0-9_-]+\|\|\|L\|') THEN 'empty_value'
            ELSE 'bad_line' END AS reason
FROM l WHERE line <> '|R||L|' AND NOT regexp_full_match(line, '(?s)[A-Za-z0-9_-]+\|\|.+\|L\|')
"""
