"""Name jobs: whole-name frequencies, frequency files and the name-pattern graph.

Each ``(spark, folder)`` function reads ``profile_export`` or ``name_counts``
from ``folder``. The ``*_SQL`` constants give the same results in plain SQL
over the landed tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweave.operators import frequency as freq
from feedweave.operators import prefix_graph as graph
from feedweave.session import materialize, run_dir
from feedweave.sources.delimited import counts_lines, read_count_lines, write_counts
from feedweave.sources.tables import read_table


def _export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_export")


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return freq.parse_counts(read_table(spark, folder, "name_counts"))


def _patterns(spark: SparkSession, folder: str) -> DataFrame:
    return graph.normalize_patterns(_parsed(spark, folder))


def last_field(spark: SparkSession, folder: str) -> DataFrame:
    return freq.last_field(_export(spark, folder))


def name_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count each whole user name and write the sorted ``value<TAB>n`` file."""
    counts = materialize(freq.value_counts(freq.last_field(_export(spark, folder))), "name_counts")
    write_counts(counts, run_dir(spark, "name_frequency"))
    return freq.with_value_rank(counts).select("value", "n", "pos")


def approx_top_names(spark: SparkSession, folder: str) -> DataFrame:
    return freq.top_values(freq.last_field(_export(spark, folder)), 20)


def parse_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder)


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    return freq.merge_counts(_parsed(spark, folder))


def sort_by_value(spark: SparkSession, folder: str) -> DataFrame:
    return freq.with_value_rank(freq.merge_counts(_parsed(spark, folder))).select("pos", "value", "n")


def counts_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write merged counts as a frequency file, read it back and number its lines by value."""
    path = run_dir(spark, "counts_file")
    write_counts(freq.merge_counts(_parsed(spark, folder)), path)
    back = freq.merge_counts(freq.parse_counts(read_count_lines(spark, path)))
    return freq.with_value_rank(counts_lines(back)).select("pos", "line")


def pattern_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return _patterns(spark, folder)


def token_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    return graph.token_prefixes(_patterns(spark, folder))


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_nodes(_patterns(spark, folder))


def graph_node_ids(spark: SparkSession, folder: str) -> DataFrame:
    return graph.node_ids(_patterns(spark, folder))


def graph_node_labels(spark: SparkSession, folder: str) -> DataFrame:
    patterns = _patterns(spark, folder)
    return graph.node_labels(graph.node_ids(patterns), patterns)


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_edges(_patterns(spark, folder))


def graph_edge_ids(spark: SparkSession, folder: str) -> DataFrame:
    patterns = _patterns(spark, folder)
    return graph.edge_ids(graph.graph_edges(patterns), graph.node_ids(patterns))


def pattern_subtree_totals(spark: SparkSession, folder: str) -> DataFrame:
    return graph.subtree_totals(_patterns(spark, folder))


def name_pattern_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Build the prefix graph; write its node and edge tables and return the nodes."""
    patterns = _patterns(spark, folder)
    ids = graph.node_ids(patterns)
    nodes = materialize(graph.node_labels(ids, patterns), "graph_nodes")
    out = run_dir(spark, "name_pattern_graph")
    nodes.write.parquet(f"{out}/nodes")
    graph.edge_ids(graph.graph_edges(patterns), ids).write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/nodes").select("id", "prefix", "label")


# Reference SQL (DuckDB) ------------------------------------------------------------------

_NO_CR = "CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END"

LAST_FIELD_SQL = f"""
SELECT export_file, line_no, string_split({_NO_CR}, chr(9))[-1] AS value FROM profile_export
"""

NAME_FREQUENCY_SQL = f"""
SELECT value, count(*) AS n, row_number() OVER (ORDER BY value COLLATE "C") AS pos
FROM (SELECT string_split({_NO_CR}, chr(9))[-1] AS value FROM profile_export)
WHERE value <> '' GROUP BY value
"""

# Parsed frequency lines: strip, split at the first TAB, keep integer counts.
PARSE_COUNTS_SQL = f"""
SELECT count_file, line_no, value, CAST(c AS BIGINT) AS n FROM (
  SELECT count_file, line_no, s, strpos(s, chr(9)) AS tab,
         CASE WHEN strpos(s, chr(9)) > 0 THEN s[1:strpos(s, chr(9)) - 1] END AS value,
         CASE WHEN strpos(s, chr(9)) > 0 THEN s[strpos(s, chr(9)) + 1:] END AS c
  FROM (SELECT count_file, line_no,
               regexp_replace({_NO_CR}, '^[ \\t]+|[ \\t]+$', '', 'g') AS s FROM name_counts)
) WHERE tab > 0 AND value <> '' AND regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL
"""

MERGE_COUNTS_SQL = f"WITH p AS ({PARSE_COUNTS_SQL}) SELECT value, CAST(sum(n) AS BIGINT) AS n FROM p GROUP BY value"

SORT_BY_VALUE_SQL = (
    f"WITH m AS ({MERGE_COUNTS_SQL}) SELECT row_number() OVER (ORDER BY value COLLATE \"C\") AS pos, value, n FROM m"
)

COUNTS_FILE_SQL = (
    f"WITH m AS ({MERGE_COUNTS_SQL}) SELECT row_number() OVER (ORDER BY value COLLATE \"C\") AS pos, "
    "value || chr(9) || CAST(n AS VARCHAR) AS line FROM m"
)

PATTERN_NORMALIZE_SQL = f"""
WITH p AS ({PARSE_COUNTS_SQL}),
q AS (SELECT regexp_replace(value, ' \\.', '') AS pattern, n, count_file, line_no FROM p)
SELECT pattern, arg_max(n, (count_file, line_no)) AS n,
       row_number() OVER (ORDER BY min((count_file, line_no))) - 1 AS ord
FROM q GROUP BY pattern
"""

_PREFIXES = f"""
WITH pn AS ({PATTERN_NORMALIZE_SQL}),
t AS (SELECT pattern, n, ord, string_split(pattern, ' ') AS tok FROM pn),
pr AS (SELECT pattern, n, ord, d AS depth, array_to_string(tok[1:d], ' ') AS prefix
       FROM t, range(1, len(tok) + 1) r(d))
"""

GRAPH_NODES_SQL = _PREFIXES + "SELECT prefix, min(depth)::INTEGER AS depth FROM pr GROUP BY prefix"

GRAPH_NODE_IDS_SQL = _PREFIXES + (
    "SELECT prefix, row_number() OVER (ORDER BY min((ord, depth))) - 1 AS id FROM pr GROUP BY prefix"
)

GRAPH_NODE_LABELS_SQL = _PREFIXES + """
, ids AS (SELECT prefix, row_number() OVER (ORDER BY min((ord, depth))) - 1 AS id FROM pr GROUP BY prefix)
SELECT ids.id, ids.prefix,
       CASE WHEN pn.pattern IS NOT NULL THEN ids.prefix || ':' || CAST(pn.n AS VARCHAR) ELSE ids.prefix END AS label
FROM ids LEFT JOIN pn ON pn.pattern = ids.prefix
"""

NAME_PATTERN_GRAPH_SQL = GRAPH_NODE_LABELS_SQL

GRAPH_EDGES_SQL = _PREFIXES + """
SELECT a.pattern, a.depth::INTEGER AS step, a.prefix AS src_prefix, b.prefix AS dst_prefix
FROM pr a JOIN pr b ON a.pattern = b.pattern AND b.depth = a.depth + 1
"""

GRAPH_EDGE_IDS_SQL = _PREFIXES + """
, ids AS (SELECT prefix, row_number() OVER (ORDER BY min((ord, depth))) - 1 AS id FROM pr GROUP BY prefix)
SELECT a.pattern, a.depth::INTEGER AS step, s.id AS src, d.id AS dst
FROM pr a JOIN pr b ON a.pattern = b.pattern AND b.depth = a.depth + 1
JOIN ids s ON s.prefix = a.prefix JOIN ids d ON d.prefix = b.prefix
"""

PATTERN_SUBTREE_TOTALS_SQL = _PREFIXES + (
    "SELECT prefix, count(*) AS patterns, CAST(sum(n) AS BIGINT) AS total FROM pr GROUP BY prefix"
)
