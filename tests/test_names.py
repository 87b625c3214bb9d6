"""Name frequencies, frequency files and the prefix graph."""

from feedweave.operators import frequency as freq
from feedweave.operators import prefix_graph as graph
from feedweave.sources.delimited import read_count_lines, write_counts


def count_lines(spark, lines, file="part-0"):
    return spark.createDataFrame([(file, i, l) for i, l in enumerate(lines, start=1)], "count_file string, line_no int, line string")


def test_whole_name_counts(spark):
    export = spark.createDataFrame(
        [("e", 1, "1\tAda Ray\r"), ("e", 2, "2\tAda Ray"), ("e", 3, "3\tBo"), ("e", 4, "4\t")],
        "export_file string, line_no int, line string",
    )
    got = {r["value"]: r["n"] for r in freq.value_counts(freq.last_field(export)).collect()}
    assert got == {"Ada Ray": 2, "Bo": 1}


def test_parse_and_merge_counts(spark):
    # Made-up frequency lines, several malformed on purpose.
    lines = ["a\t2", "a\tx", "b\t-1", "a\t3", "c", "d\t1\t2", "  e\t+4 \r", "", "f\t3.0", "\t5"]
    got = {r["value"]: r["n"] for r in freq.merge_counts(freq.parse_counts(count_lines(spark, lines))).collect()}
    assert got == {"a": 5, "b": -1, "e": 4}


def test_counts_file_round_trip(spark, scratch):
    counts = spark.createDataFrame([("Zed", 3), ("abe", 1), ("Émile", 2), ("a b", -4)], "value string, n bigint")
    write_counts(counts, f"{scratch}/counts")
    back = freq.merge_counts(freq.parse_counts(read_count_lines(spark, f"{scratch}/counts")))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))
    ranked = [r["value"] for r in freq.with_value_rank(counts).orderBy("pos").collect()]
    assert ranked == ["Zed", "a b", "abe", "Émile"]


def test_normalize_keeps_last_count(spark):
    lines = ["a b .\t9", "x\t2", "a b\t4", "a . b . c\t1"]
    rows = {r["pattern"]: (r["n"], r["ord"]) for r in graph.normalize_patterns(freq.parse_counts(count_lines(spark, lines))).collect()}
    assert rows == {"a b": (4, 0), "x": (2, 1), "a b . c": (1, 2)}


def prefix_graph(spark, lines, partitions=None):
    parsed = freq.parse_counts(count_lines(spark, lines))
    if partitions:
        parsed = parsed.repartition(partitions)
    patterns = graph.normalize_patterns(parsed)
    ids = graph.node_ids(patterns)
    labels = {r["prefix"]: (r["id"], r["label"]) for r in graph.node_labels(ids, patterns).collect()}
    edges = sorted((r["src"], r["dst"]) for r in graph.edge_ids(graph.graph_edges(patterns), ids).collect())
    return labels, edges


def test_graph_example(spark):
    lines = ["a b c\t2", "a b d\t1", "a b\t4", "a b .\t9"]
    labels, edges = prefix_graph(spark, lines)
    assert labels == {"a": (0, "a"), "a b": (1, "a b:9"), "a b c": (2, "a b c:2"), "a b d": (3, "a b d:1")}
    assert edges == [(0, 1), (0, 1), (0, 1), (1, 2), (1, 3)]


def test_ids_do_not_depend_on_partitioning(spark):
    lines = [f"n{i % 17} m{i % 5} k{i}\t{i}" for i in range(300)] + ["solo\t1"]
    base = prefix_graph(spark, lines)
    assert prefix_graph(spark, lines, partitions=7) == base
    labels, edges = base
    assert sorted(i for i, _ in labels.values()) == list(range(len(labels)))
    roots = sum(1 for p in labels if " " not in p)
    assert len(set(edges)) == len(labels) - roots


def test_two_spaces_give_an_empty_token(spark):
    df = spark.createDataFrame([("a  b",)], "pattern string")
    assert graph.token_prefixes(df).first()["prefixes"] == ["a", "a ", "a  b"]


def test_subtree_totals_match_whole_tokens(spark):
    lines = ["Ka\t1", "Kalo Ren\t2", "Ka Ren\t3"]
    patterns = graph.normalize_patterns(freq.parse_counts(count_lines(spark, lines)))
    got = {r["prefix"]: (r["patterns"], r["total"]) for r in graph.subtree_totals(patterns).collect()}
    assert got["Ka"] == (2, 4) and got["Kalo"] == (1, 2)
