"""Text quality by naive Bayes support vectors over character n-grams.

Whether an n-gram occurs in a text is scaled by how much more often it occurs in good texts than in
bad ones; a linear hinge-loss model is fitted to these features by dual coordinate descent, and its
margin is turned into a probability on labelled texts it was not fitted to.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm import arrays
from feedweave.sources.tables import read_table

#: Labelled rows of each class that the model is fitted to at most.
SAMPLE_ROWS = 2500
BUCKETS = 1 << 16
EPOCHS, COST = 15, 0.1
ACCEPT = 0.7


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the distinct 3-byte runs of each text, and where each text's buckets begin."""
    wide = data.astype(np.uint32)
    runs = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.flatnonzero(row[:-2] == row[2:]) if len(data) > 2 else np.zeros(0, np.int64)
    keys = np.sort(row[whole] * BUCKETS + runs[whole])
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys % BUCKETS, np.searchsorted(keys, np.arange(len(offsets)) * BUCKETS)


def _margins(grams: np.ndarray, firsts: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    sums = np.append(0.0, np.cumsum(weights[grams]))
    return (sums[firsts[1:]] - sums[firsts[:-1]]) / np.sqrt(np.maximum(np.diff(firsts), 1)) + bias


def _sample(docs: DataFrame, labels: DataFrame) -> list:
    """The n-grams of at most ``SAMPLE_ROWS`` labelled texts of each class, chosen by hashed id."""

    def features(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                grams, firsts = _grams(*arrays.flat(part.column("text")))
                rows = [grams[a:b].astype("<u4").tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(rows, pa.binary())], ["label", "grams"])

    rank = F.expr("row_number() OVER (PARTITION BY label ORDER BY xxhash64(doc_id), doc_id)")
    ids = labels.where("label IN (0, 1)").withColumn("_rank", rank).where(F.col("_rank") <= SAMPLE_ROWS)
    # At most two classes of SAMPLE_ROWS ids, so the texts are looked up by a broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(ids.select("doc_id", "label")), "doc_id")
    return texts.select("text", "label").mapInArrow(features, "label int, grams binary").collect()


def _descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the hinge-loss model over scaled, length-normalised indicators."""
    weights, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    values = [ratios[x] / np.sqrt(max(len(x), 1)) for x in rows]
    norms = [float(v @ v) + 1 for v in values]
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(rows)).tolist():
            gradient = signs[k] * (weights[rows[k]] @ values[k] + bias) - 1
            new = min(max(alpha[k] - gradient / norms[k], 0), COST)
            step = (new - alpha[k]) * signs[k]
            if step:
                weights[rows[k]] += step * values[k]
                bias += step
                alpha[k] = new
    return weights * ratios, bias


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit to the documents that ``labels`` (doc_id, label) marks 0 or 1; other labels are left out.

    With no row of one class the model scores every text by the class that exists, or 0.5.
    """
    found = sorted((r["label"], bytes(r["grams"])) for r in _sample(docs, labels))
    signs = np.array([2 * y - 1 for y, _ in found])
    if len(set(signs.tolist())) < 2:
        return Model(np.zeros(BUCKETS), 0.0, 0.0, 4.0 * float(signs[0]) if len(signs) else 0.0)
    rows = [np.frombuffer(x, "<u4").astype(np.int64) for _, x in found]
    counts = {s: 1 + np.bincount(np.concatenate([r for r, y in zip(rows, signs, strict=True) if y == s]), minlength=BUCKETS) for s in (1, -1)}
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
    ratios[counts[1] + counts[-1] == 2] = 0
    check = np.arange(len(rows)) % 5 == 0
    fit = np.flatnonzero(~check)
    weights, bias = _descend([rows[k] for k in fit], signs[fit], ratios)
    held = [rows[k] for k in np.flatnonzero(check)]
    margins = _margins(np.concatenate(held), np.append(0, np.cumsum([len(x) for x in held])), weights, bias)
    slope, shift = _calibrate(margins, signs[check] > 0)
    return Model(weights, bias, slope, shift)


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that best turns margins into probabilities."""
    x = np.stack([margins, np.ones(len(margins))])
    # Targets just inside 0 and 1 keep the curve finite when the margins separate the classes.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        theta -= np.linalg.solve((x * p * (1 - p)) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * theta)
    return max(float(theta[0]), 0.0), float(theta[1])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per document ``score``, the probability of label 1, from its whole text; a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        weights, bias, slope, shift = shared.value
        for batch in batches:
            for part in arrays.slices(batch):
                margins = _margins(*_grams(*arrays.flat(part.column("text"))), weights, bias)
                scores = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, score double")


def held_out() -> F.Column:
    """A quarter of all documents, chosen by a checksum of the id, from which nothing is learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from the labels of documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    model = train(docs, labels.select("doc_id", F.col("quality").cast("int").alias("label")))
    predicted = (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted)
