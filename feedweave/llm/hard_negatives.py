"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Anchors search all rows with a threshold join on inner products. Each task indexes its vectors by
dimension, the ones with the most weight first, and adds up partial scores. The index leaves out the
last dimensions, as soon as what remains of two vectors' norms can't reach the threshold by itself;
they are only read for pairs whose partial score and remaining norms still can. An anchor's threshold
starts high and is lowered until its windows are full, so every window holds exactly the best rows.

Anchors are searched in blocks of bounded size, each in two passes over the rows: the first finds the
positives, whose scores are the windows of the second.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave.sources.tables import read_table

#: Anchors per block on average. A block's vectors are sent to every task.
BLOCK = 4096
#: Larger components could make a score that is no long.
LARGEST = 1 << 28
#: Dimensions that are added to all partial scores at once, and anchors whose partial scores a task holds.
_SLAB, _HELD = 8, 256


class Vectors(NamedTuple):
    whole: np.ndarray  # integers
    parts: np.ndarray  # the same as floats, dimensions in the order of the index
    rest: np.ndarray  # norm of what remains from each slab on

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(*(x[rows] for x in self))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of a list column as a matrix; short rows are filled up with zeros, which add to no score."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.zeros((len(sizes), dims), np.int64)
    inside = place < dims
    whole[row[inside], place[inside]] = column.flatten().to_numpy()[inside]
    return whole


def _vectors(whole: np.ndarray, order: np.ndarray) -> Vectors:
    parts = whole[:, order].astype(float)
    slabs = np.add.reduceat(np.square(parts), np.arange(0, len(order), _SLAB), axis=1) if len(order) else np.zeros((len(parts), 0))
    rest = np.sqrt(np.cumsum(slabs[:, ::-1], axis=1)[:, ::-1])
    return Vectors(whole, parts, np.hstack([rest, np.zeros((len(parts), 1))]))


def reaching(anchors: Vectors, rows: Vectors, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (anchor, row) with a score of at least the anchor's threshold, and their scores."""
    n_slabs = anchors.rest.shape[1] - 1
    # Floating-point sums may be off by a little; the bounds allow for it.
    slack = 1 + 1e-9 * anchors.rest[:, 0] * rows.rest[:, 0].max(initial=0)
    scores, slab = np.zeros((len(least), len(rows.rest))), 0
    while slab < n_slabs and (not slab or (anchors.rest[:, slab] * rows.rest[:, slab].max(initial=0) >= least).any()):
        dims = slice(slab * _SLAB, (slab + 1) * _SLAB)
        scores += anchors.parts[:, dims] @ rows.parts[:, dims].T
        slab += 1
    i, j = np.nonzero(scores + np.outer(anchors.rest[:, slab], rows.rest[:, slab]) >= (least - slack)[:, None])
    partial = scores[i, j]
    for slab in range(slab, n_slabs):
        dims = slice(slab * _SLAB, (slab + 1) * _SLAB)
        partial += np.einsum("ij,ij->i", anchors.parts[i, dims], rows.parts[j, dims])
        keep = partial + anchors.rest[i, slab + 1] * rows.rest[j, slab + 1] >= (least - slack)[i]
        i, j, partial = i[keep], j[keep], partial[keep]
    exact = np.einsum("ij,ij->i", anchors.whole[i], rows.whole[j])
    keep = exact >= least[i]
    return i[keep], j[keep], exact[keep]


class Best(NamedTuple):
    """The best rows of each window so far, window by window."""

    window: np.ndarray
    score: np.ndarray
    row: np.ndarray

    def add(self, window: np.ndarray, score: np.ndarray, row: np.ndarray, size: int) -> Best:
        window, score, row = (np.concatenate(x) for x in zip(self, (window, score, row), strict=True))
        order = np.lexsort((row, -score, window))
        window, score, row = window[order], score[order], row[order]
        copy = np.zeros(len(row), bool)
        copy[1:] = (window[1:] == window[:-1]) & (score[1:] == score[:-1]) & (row[1:] == row[:-1])
        window, score, row = window[~copy], score[~copy], row[~copy]
        keep = np.arange(len(row)) - np.searchsorted(window, window) < size
        return Best(window[keep], score[keep], row[keep])


class Search(NamedTuple):
    """Anchors and their windows: ranges of scores (low to high) of which the first ``size`` rows are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: Vectors
    order: np.ndarray
    low: np.ndarray  # anchors x windows; an absent window has a high below its low
    high: np.ndarray
    size: int
    same: bool  # whether rows must have the anchor's label, or another one

    def add(self, best: Best, batch: pa.RecordBatch) -> Best:
        """The best rows after those of the batch."""
        label, row_id = (batch.column(c).to_numpy() for c in ("label", "vec_id"))
        rows = _vectors(_matrix(batch.column("vector"), len(self.order)), self.order)
        for own in np.unique(self.labels):
            fit = np.flatnonzero((label == own) == self.same)
            members = np.flatnonzero((self.labels == own) & (self.low <= self.high).any(1))
            for k in range(0, len(members) if len(fit) else 0, _HELD):
                best = self._fill(best, members[k : k + _HELD], rows.take(fit), row_id[fit])
        return best

    def _fill(self, best: Best, who: np.ndarray, rows: Vectors, row_id: np.ndarray) -> Best:
        """Lower the anchors' thresholds until their windows are full or nothing is left to find."""
        width = self.low.shape[1]
        top = self.vectors.rest[who, 0] * rows.rest[:, 0].max()
        level = 0.5
        while len(who):
            low, high = self.low[who], self.high[who]
            windows = who[:, None] * width + np.arange(width)
            # Where a full window's last row stands, only better ones matter.
            first, end = (np.searchsorted(best.window, windows, side) for side in ("left", "right"))
            full = end - first == self.size
            worst = best.score[np.minimum(end, len(best.score)) - 1] if len(best.score) else low
            need = np.where(low > high, np.inf, np.where(full, np.maximum(low, worst), low)).min(1)
            start = np.minimum(top, np.where(low > high, -np.inf, high).max(1)) * level if level else need
            least = np.maximum(need, start)
            i, j, score = reaching(self.vectors.take(who), rows, least)
            other = row_id[j] != self.ids[who[i]]
            i, j, score = i[other], j[other], score[other]
            at, window = np.nonzero((score[:, None] >= low[i]) & (score[:, None] <= high[i]))
            best = best.add(who[i[at]] * width + window, score[at], row_id[j[at]], self.size)
            more = least > need
            who, top = who[more], top[more]
            level = level / 2 if level > 0.1 else 0
        return best


def _search(rows: DataFrame, search: Search) -> DataFrame:
    """The best rows of every window: anchor (its place in the block), window, score, row."""
    shared, width = rows.sparkSession.sparkContext.broadcast(search), search.low.shape[1]

    def run(batches):
        best = Best(*(np.zeros(0, np.int64) for _ in range(3)))
        for batch in batches:
            if batch.num_rows:
                best = shared.value.add(best, batch)
        anchor, window = np.divmod(best.window, width)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, window, best.score, best.row)], ["anchor", "window", "score", "row"])

    found = rows.mapInArrow(run, "anchor long, window long, score long, row long").distinct()
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "row"))
    return found.withColumn("rank", place).where(F.col("rank") <= search.size)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of another label
    that score between ``least`` and ``most`` percent of the positive's score.

    Both tables have vec_id, label and ``vector``, an array of integers; a score is an inner product, and
    of equal scores the smaller vec_id comes first. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score. Rows with a null in any of the three, or with a component beyond
    2**28, take no part. Short vectors count as if filled up with zeros. Copies of a row count once, of
    anchors with one vec_id any one is taken, and rows with an anchor's vec_id are never its positives. Positives with a negative score have no negatives.
    """
    extreme = f"vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> coalesce(abs(x) <= {LARGEST}, false))"
    vector = F.col("vector").cast("array<long>").alias("vector")
    rows, anchors = (x.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector).where(extreme) for x in (rows, anchors))
    spark, n_blocks = rows.sparkSession, -(-anchors.count() // BLOCK)
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for number in range(n_blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == number).dropDuplicates(["vec_id"]).toArrow().combine_chunks()
        if not block.num_rows:
            continue
        ids, labels = (block.column(c).to_numpy() for c in ("vec_id", "label"))
        lists = block.column("vector").combine_chunks()
        whole = _matrix(lists, int(lists.value_lengths().to_numpy(zero_copy_only=False).max()))
        order = np.argsort(-np.square(whole, dtype=float).sum(0), kind="stable")
        every = np.full((len(ids), 1), np.inf)
        search = Search(ids, labels, _vectors(whole, order), order, -every, every, positives, True)
        near = _search(rows, search).toArrow()
        anchor, place, score, row = (near.column(c).to_numpy() for c in ("anchor", "rank", "score", "row"))
        low, high = np.full((2, len(ids), positives), np.inf)
        low[anchor, place - 1] = -(-least * score // 100)
        high[anchor, place - 1] = most * score // 100
        high[np.isinf(low)] = -np.inf
        windows = _search(rows, search._replace(low=low, high=high, size=negatives, same=False))
        known = pa.table({"anchor": anchor, "window": place.astype(np.int64) - 1, "anchor_id": ids[anchor], "positive_id": row, "positive_score": score})
        found = found.union(
            windows.join(spark.createDataFrame(known), ["anchor", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        )
    return found


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding among all embeddings.

    Vectors are compared in steps of 1/256. Every seventh row has the next label, as a stand-in for rows
    that were labelled wrongly.
    """
    whole = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = read_table(spark, folder, "embeddings").where(whole).select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"),
    )
    return hard_negatives(rows, rows.where("vec_id % 50 = 0"))
