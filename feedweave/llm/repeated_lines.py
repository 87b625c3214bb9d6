"""Removal of lines that appeared before, exactly or with a few edits, in DataFrame operations only.

A line that may differ by k edits is cut into k + 1 segments, so one of them stays unchanged. The outer
segments are cut at a fixed distance from the nearer end of the line: an edit elsewhere doesn't move them.
Only where both outer segments were edited, an inner one must be unchanged, and it has moved by one
character at most, or the other inner one has. So lines meet on few hashes, each of a segment, its number
and the length that all segments were cut from. Lengths are taken in steps, and a line that is just over
a step is also cut by the step below.

A line goes if one earlier line is near, so every line is first compared with the earliest line that
shares a segment, and only lines without a hit are compared with all others. Lines are verified by an edit
distance that only fills the band of k diagonals. Longer lines may differ by more edits; of two lines the
shorter one decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.session import materialize
from feedweave.sources.tables import read_table

#: Shorter lines are only compared exactly, since an edit makes them another line.
NEAR_CHARS = 20
#: From which length on how many edits are allowed; three is the most that the segments serve.
EDITS = ((NEAR_CHARS, 1), (100, 2), (200, 3))
#: Steps in which lengths are taken, by the number of edits.
_STEP = {1: 4, 2: 12, 3: 16}


def _classes(edits: int | tuple[tuple[int, int], ...]) -> list[tuple[int, int, int]]:
    """Shortest length, the length that is too long, and edits of each class of lines."""
    steps = ((NEAR_CHARS, edits),) if isinstance(edits, int) else edits
    return [(low, high, most) for (low, most), (high, _) in zip(steps, (*steps[1:], (2**31 - 1, 0)), strict=True)]


def _cuts(classes: list[tuple[int, int, int]]) -> Column:
    """How a line is cut: the edits and the length that is cut up, for each way in which another line may meet it, else null."""
    length, ways = F.length("line"), []
    for low, high, most in classes:
        step = _STEP[most]
        over = length % step
        cut = lambda span, most=most: F.struct(F.lit(most).alias("edits"), span.alias("span"))
        # Lines a little longer than the class meet its longest lines.
        inside = (length >= low) & (length < high + most)
        ways += [F.when(inside, cut(length - over)), F.when(inside & (over < most), cut(length - over - step))]
    return F.array(*ways)


def _segments(line: Column, edits: Column, span: Column) -> Column:
    """Hashes of the segments of a line; inner ones also where one more or one less character stands outside."""
    size, length = F.floor(span / (edits + 1)).cast("int"), F.length(line)
    key = lambda number, begin: F.xxhash64(edits, span, F.lit(number), F.substring(line, begin + 1, size))
    left, right = ([key(n, begin + k) for k in (-1, 0, 1)] for n, begin in ((2, size), (3, length - 2 * size)))
    none = F.array().cast("array<bigint>")
    return F.concat(
        F.array(key(0, F.lit(0)), key(1, length - size)),
        F.when(edits > 1, F.array(*left)).otherwise(none),
        F.when(edits > 2, F.array(*right)).otherwise(none),
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with its place and a hash, null for one without a visible character."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return lines.withColumn("hash", F.when(F.col("line").rlike("[^ \t\r]"), F.xxhash64("line")))


def _near(classes: list[tuple[int, int, int]]) -> Column:
    """Whether ``line`` is near ``other_line``, which stands at an earlier place.

    ``letters`` has a bit for each character that a line holds an odd number of times. An edit changes two
    of them at most, which rules out most lines that differ in whole words.
    """
    one, two = F.col("line"), F.col("other_line")
    shorter = F.least(F.length(one), F.length(two))
    close = F.coalesce(*(F.when((shorter >= low) & (shorter < high), F.levenshtein(one, two, most) >= 0) for low, high, most in classes))
    changed = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters")))
    return (changed <= 2 * max(most for _, _, most in classes)) & (F.col("place") > F.col("other_place")) & close


def _later_lines(docs: DataFrame, classes: list[tuple[int, int, int]]) -> DataFrame:
    """The hash of every line that is near another line whose first copy came before its own."""
    lines = _lines(docs).where(F.col("hash").isNotNull() & (F.length("line") >= classes[0][0]))
    keys = (
        lines.select("doc_id", "pos", "hash", "line", F.explode(_cuts(classes)).alias("cut"))
        .where("cut IS NOT NULL")
        .select("doc_id", "pos", "hash", F.explode(_segments(F.col("line"), F.col("cut.edits"), F.col("cut.span"))).alias("key"))
    )
    shared = keys.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("key")
    members = keys.join(shared, "key").groupBy("key", "hash").agg(F.min(F.struct("doc_id", "pos")).alias("place"))
    members = materialize(members, "lines_sharing_a_segment")

    wanted = members.groupBy("hash").agg(F.min("place").alias("place"))
    by_document = wanted.groupBy("place.doc_id").agg(F.collect_list(F.struct("hash", "place.pos")).alias("wanted"))
    texts = materialize(
        docs.select("doc_id", "text").join(by_document, "doc_id")
        .select("doc_id", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
        .select("w.hash", F.struct("doc_id", "w.pos").alias("place"), F.get("lines", F.col("w.pos")).alias("line"))
        .withColumn("letters", F.expr("aggregate(split(line, ''), 0L, (bits, x) -> bits ^ shiftleft(1L, ascii(x) % 64))")),
        "their_texts",
    )
    other = texts.withColumnsRenamed({"hash": "other", "place": "other_place", "line": "other_line", "letters": "other_letters"})
    members = members.select("key", "hash")
    earliest = members.join(texts.select("hash", "place"), "hash").groupBy("key").agg(F.min(F.struct("place", "hash")).alias("first"))
    tried = members.join(earliest, "key").where("hash != first.hash").select("hash", F.col("first.hash").alias("other")).distinct()
    near = _near(classes)
    hits = materialize(tried.join(texts, "hash").join(other, "other").where(near).select("hash").distinct(), "near_lines")

    rest = members.join(hits, "hash", "left_anti").join(texts, "hash")
    before = members.withColumnRenamed("hash", "other").join(other, "other")
    return hits.union(rest.join(before, "key").where(near).select("hash")).distinct()


def repeated(docs: DataFrame, edits: int | tuple[tuple[int, int], ...] = EDITS) -> DataFrame:
    """The lines (doc_id, pos) that an equal or near line came before.

    Lines come in the order of doc_id and then of their place. Lines without a visible character are
    never among them. Both lines of a near pair are judged on the input, not on what is left. ``edits`` is
    one number for all lines, three at most, or pairs of a length and the edits allowed from it on.
    """
    lines = _lines(docs).select("doc_id", "pos", "hash").where("hash IS NOT NULL")
    first = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n"))
    near = _later_lines(docs, _classes(edits)).withColumn("near", F.lit(True))
    verdict = first.join(near, "hash", "left").where("n > 1 OR near")
    return lines.join(verdict, "hash").where(F.col("near").isNotNull() | (F.struct("doc_id", "pos") != F.col("first"))).select("doc_id", "pos")


def without_repeated_lines(docs: DataFrame, edits: int | tuple[tuple[int, int], ...] = EDITS, keep: Sequence[str] = ()) -> DataFrame:
    """Per document n_lines, n_removed and ``kept``, its text without the lines that came before.

    A null text stays null. Documents with a null id are left out. Rows that are repeated whole count as one
    document and all get its result. Other columns are ignored, but for those to keep.
    """
    docs = docs.where("doc_id IS NOT NULL")
    gone = repeated(docs, edits).groupBy("doc_id").agg(F.collect_set("pos").alias("gone"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, pos: ~F.array_contains("gone", pos))
    return docs.select("doc_id", "text", *keep).join(gone, "doc_id", "left").select(
        "doc_id",
        *keep,
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept"),
    )


def documents_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document, or an earlier place in it, has."""
    return without_repeated_lines(read_table(spark, folder, "documents"))
