"""Language identification by cross-parsing: the language whose text explains a document in the fewest phrases.

A suffix automaton is built over labelled text of each language. A document is parsed greedily into
the longest phrases that occur in that text; text of the same language needs few of them. Documents
are cut into lanes of equal length that step through the automata side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedweave.llm import arrays
from feedweave.sources.tables import read_table

UNKNOWN = "und"
#: Labelled text kept per language: documents, and bytes of their texts together.
SAMPLE_DOCS, SAMPLE_BYTES = 60, 24_000
LANE = 512

#: Bytes that carry no sign of a language are all read as a space: ASCII other than letters.
_CLASS = arrays.LOWER.copy()
_CLASS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text`` from state 0."""
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        state, at = len(follow), last
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and byte not in follow[at]:
            follow[at][byte] = state
            at = link[at]
        if at >= 0:
            target = follow[at][byte]
            if length[at] + 1 != length[target]:
                copy = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and follow[at].get(byte) == target:
                    follow[at][byte] = copy
                    at = link[at]
                link[target] = target = copy
            link[state] = target
        last = state
    return follow


def _table(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The automaton as one array, and the column of each byte; column 0 is for bytes the text lacks."""
    column = np.zeros(256, np.int64)
    present = np.unique(np.frombuffer(text, np.uint8))
    column[present] = np.arange(1, len(present) + 1)
    follow = suffix_automaton(text)
    table = np.zeros((len(follow), len(present) + 1), np.int32)
    for state, targets in enumerate(follow):
        for byte, target in targets.items():
            table[state, column[byte]] = target
    return table.ravel() * np.int32(len(present) + 1), column


def train(labelled: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, float]]:
    """An automaton per language of ``labelled`` (doc_id, text, lang) and the cost of one of its phrases.

    A language is learnt from at most ``SAMPLE_DOCS`` documents, taken in the order of their hashed
    ids, and ``SAMPLE_BYTES`` bytes, an equal share of each. The share begins at a place that the hash
    picks, so a header that many documents open with is not learnt again and again. Rows without text
    or lang are left out.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    rank = F.expr("row_number() OVER (PARTITION BY lang ORDER BY xxhash64(doc_id), doc_id)")
    ids = known.select("doc_id", "lang").withColumn("_rank", rank).where(F.col("_rank") <= SAMPLE_DOCS)
    ids = ids.withColumn("_share", F.expr(f"int({SAMPLE_BYTES} / count(*) OVER (PARTITION BY lang))"))
    place = F.expr("int(pmod(xxhash64(doc_id, 1), greatest(length(text) - _share, 0) + 1)) + 1")
    sample = known.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("lang", "_rank", F.substring("text", place, F.col("_share")).alias("text"))
    texts: dict[str, list[tuple[int, bytes]]] = {}
    for row in sample.collect():
        texts.setdefault(row["lang"], []).append((row["_rank"], row["text"].encode()))
    models = {}
    for lang, found in texts.items():
        share = SAMPLE_BYTES // len(found)
        text = b" ".join(x[:share] for _, x in sorted(found))
        text = _CLASS[np.frombuffer(text, np.uint8)].tobytes()
        if text.strip():
            models[lang] = (*_table(text), float(np.log2(len(text) + 2)))
    return models


def _phrases(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, table: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The number of phrases in each lane; lanes are sorted by length, the longest first."""
    width = int(column.max()) + 1
    codes = column[_CLASS[data]].astype(np.int32)
    state, phrases = np.zeros(len(begins), np.int32), np.zeros(len(begins), np.int64)
    sizes = ends - begins
    active = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), "left")
    root = table[:width]
    for step, lanes in enumerate(active.tolist()):
        code = codes[begins[:lanes] + step]
        after = table[state[:lanes] + code]
        new = after == 0
        phrases[:lanes] += new
        state[:lanes] = np.where(new, root[code], after)
    return phrases + 1


def identify(docs: DataFrame, models: dict, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per document the columns to keep, ``lang_pred`` and ``score``, from 0 (two languages fit alike) to 1.

    Whole texts are read. A null text, one without a letter, or one with no language to compare with
    is ``und`` with score 0. Languages that fit equally well are decided by name.
    """
    names = sorted(models)
    shared = docs.sparkSession.sparkContext.broadcast([models[n] for n in names])

    def predict(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                data, offsets = arrays.flat(part.column("text"))
                sizes = np.diff(offsets)
                lanes = -(-sizes // LANE)
                row = np.repeat(np.arange(len(sizes)), lanes)
                begins = offsets[row] + LANE * (np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
                ends = np.minimum(begins + LANE, offsets[row + 1])
                order = np.argsort(begins - ends, kind="stable")
                row, begins, ends = row[order], begins[order], ends[order]
                cost = np.ones((len(sizes), max(2, len(names))))
                for k, (table, column, weight) in enumerate(shared.value):
                    phrases = np.bincount(row, _phrases(data, begins, ends, table, column), len(sizes))
                    cost[:, k] = weight * phrases / np.maximum(sizes, 1)
                if len(names) == 1:
                    cost[:, 1] = np.inf
                letter = arrays.per_text(_CLASS[data] != 32, offsets) > 0
                for k in np.flatnonzero(letter & (arrays.per_text((data < 128) & (_CLASS[data] != 32), offsets) == 0)):
                    letter[k] = any(map(str.isalpha, part.column("text")[int(k)].as_py()))
                best = np.argmin(cost, 1)
                two = np.partition(cost, 1, 1)[:, :2]
                score = np.where(letter & bool(names), 1 - two[:, 0] / two[:, 1], 0.0)
                lang = [names[b] if ok and names else UNKNOWN for b, ok in zip(best.tolist(), letter.tolist(), strict=True)]
                columns = [*(part.column(c) for c in keep), pa.array(lang, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "lang_pred", "score"])

    schema = StructType([docs.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    return docs.select(*{*keep, "text"}).mapInArrow(predict, schema)


def held_out() -> F.Column:
    """A fifth of all documents, chosen by a checksum of the id, from which nothing is learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labels of those that are not held out."""
    docs = read_table(spark, folder, "documents")
    return identify(docs, train(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
