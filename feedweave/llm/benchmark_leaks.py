"""Benchmark decontamination: BM25 search of the test items with every training passage.

The test items form an inverted index. Each passage of each document is a query against it, and all
items that reach a share of their own best score are retrieved. Passages and blocks of items whose
highest possible score is too low are skipped without being scored. An item counts as leaked when
its question and its answer both reappear in the passage. Longer items are searched with longer
passages, at least twice their words, so that a copy lies within one passage wherever it stands.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm import arrays
from feedweave.session import materialize
from feedweave.sources.tables import read_table

#: Words of the shortest passages; each begins half a passage after the one before.
PASSAGE = 128
#: The share of an item's score for its own text that a passage must reach.
RETRIEVE = 0.5
#: The share of the 3-word runs of the question, and of the answer, that the passage must hold.
OVERLAP = 0.7
#: The fewest words of a question or an answer; shorter items are judged as a whole.
PART = 8
#: Items in one index; more are searched index by index, with the word weights of all items.
INDEX_ITEMS = 20_000
BLOCK = 32
SLOTS = 1 << 20
K1, B = 1.2, 0.75

SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long, last_word long"


class Index(NamedTuple):
    passage: int  # words of the passages that are searched for these items
    ids: np.ndarray
    terms: np.ndarray  # distinct word hashes, sorted
    slots: np.ndarray  # highest impact of any term, by the term's first 20 bits
    block_ids: np.ndarray  # postings of term blocks: block, its highest impact
    block_tops: np.ndarray
    block_firsts: np.ndarray  # by term
    items: np.ndarray  # postings: item, impact
    impacts: np.ndarray
    firsts: np.ndarray  # by term block
    parts: list[tuple[np.ndarray, np.ndarray]]  # 3-word runs of question and answer


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = arrays.flat(texts)
    data = arrays.LOWER[data]
    begins, ends, firsts = arrays.words(data, offsets)
    return arrays.span_hashes(data, begins, ends), firsts, data, ends


def _answer_begin(data: np.ndarray, ends: np.ndarray) -> int:
    """The word after which an item's answer begins: the last sentence that leaves ``PART`` words on either side."""
    stops = np.flatnonzero(np.isin(data[ends - 1], list(b".?!:"))) + 1
    stops = stops[(stops >= PART) & (stops <= len(ends) - PART)]
    return int(stops[-1]) if len(stops) else len(ends)


def _runs(hashes: np.ndarray) -> np.ndarray:
    size = min(3, len(hashes))
    return np.unique(arrays.ngrams(hashes, np.array([0, len(hashes)]), size)[0]) if size else np.zeros(0, np.uint64)


class Weights(NamedTuple):
    """What BM25 needs to know of the whole benchmark."""

    n_items: int
    mean_words: float
    terms: np.ndarray  # word hashes, sorted; at least those of the items to index
    counts: np.ndarray  # items that hold each


def item_words(items: DataFrame) -> DataFrame:
    """``item_id, n_words, terms``: the distinct word hashes of every item with a word."""

    def split(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                hashes, firsts, _, _ = _words(part.column("text"))
                terms = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), pa.array(np.diff(firsts)), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "n_words", "terms"]
                )

    return items.select("item_id", "text").mapInArrow(split, "item_id long, n_words long, terms array<long>").where("n_words > 0")


def build(rows: list[tuple[int, str]], weights: Weights) -> list[Index]:
    """Indexes of (item_id, text), one for each passage length that the items need."""
    hashes, firsts, data, ends = _words(pa.array([t for _, t in rows], pa.string()))
    sizes = np.diff(firsts)
    owner = np.repeat(np.arange(len(rows)), sizes)
    terms, term = np.unique(hashes, return_inverse=True)
    pairs, counts = np.unique(term * len(rows) + owner, return_counts=True)
    term, item = pairs // len(rows), pairs % len(rows)
    holders = weights.counts[np.searchsorted(weights.terms, terms)]
    weight = np.log(1 + (weights.n_items + 0.5) / (holders + 0.5))
    norm = K1 * (1 - B + B * sizes / weights.mean_words)
    impacts = weight[term] * counts * (K1 + 1) / (counts + norm[item])
    impacts /= np.bincount(item, impacts, len(rows))[item]
    parts = []
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        cut = a + _answer_begin(data, ends[a:b]) if b > a else a
        parts.append((_runs(hashes[a:cut]), _runs(hashes[cut:b])))
    passages = np.array([max(PASSAGE, 2 << (n - 1).bit_length()) for n in np.maximum(sizes, 1).tolist()])
    indexes = []
    for passage in np.unique(passages).tolist():
        own = np.flatnonzero(passages == passage)
        at = np.flatnonzero(passages[item] == passage)
        used, own_term = np.unique(term[at], return_inverse=True)
        ids = np.array([rows[i][0] for i in own])
        indexes.append(_index(passage, ids, terms[used], own_term, np.searchsorted(own, item[at]), impacts[at], [parts[i] for i in own]))
    return indexes


def _index(passage: int, ids: np.ndarray, terms: np.ndarray, term: np.ndarray, item: np.ndarray, impacts: np.ndarray, parts: list) -> Index:
    """Index of postings (term, item, impact) in the order of term and item."""
    slots = np.zeros(SLOTS, np.float32)
    np.maximum.at(slots, (terms[term] >> np.uint64(44)).astype(np.int64), impacts)
    block = item // BLOCK
    begin = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (block[1:] != block[:-1]))) if len(term) else term
    return Index(
        passage, ids, terms, slots * np.float32(1.0001), block[begin], np.maximum.reduceat(impacts, begin) if len(begin) else impacts,
        np.searchsorted(term[begin], np.arange(len(terms) + 1)), item, impacts, np.append(begin, len(term)), parts,
    )


def _expand(firsts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of the named lists, and for each the position in ``which`` it comes from."""
    sizes = firsts[which + 1] - firsts[which]
    source = np.repeat(np.arange(len(which)), sizes)
    return np.repeat(firsts[which] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(source)), source


def retrieve(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every (passage, item, score) with a score of ``RETRIEVE`` or more; passages are word ranges."""
    top = index.slots[(hashes >> np.uint64(44)).astype(np.int64)]
    hit = np.flatnonzero(top)
    low, high = np.searchsorted(hit, begins), np.searchsorted(hit, ends)
    # First bound: all hits of a passage, repeated words included.
    sums = np.append(0.0, np.cumsum(top[hit], dtype=float))
    keep = np.flatnonzero(sums[high] - sums[low] >= RETRIEVE)
    passage = np.repeat(keep, (high - low)[keep])
    word = np.repeat(low[keep] - np.cumsum((high - low)[keep]) + (high - low)[keep], (high - low)[keep]) + np.arange(len(passage))
    # Second bound: distinct words that the index has.
    found = np.searchsorted(index.terms, hashes[hit])
    found[found == len(index.terms)] = 0
    real = index.terms[found] == hashes[hit]
    pairs = np.unique((passage * len(index.terms) + found[word])[real[word]])
    passage, term = pairs // len(index.terms), pairs % len(index.terms)
    bound = np.bincount(passage, index.slots[(index.terms[term] >> np.uint64(44)).astype(np.int64)], len(begins))
    passage, term = passage[bound[passage] >= RETRIEVE], term[bound[passage] >= RETRIEVE]
    # Third bound: the highest score that any item of a block can reach.
    entry, source = _expand(index.block_firsts, term)
    blocks = len(index.ids) // BLOCK + 1
    keys, which = np.unique(passage[source] * blocks + index.block_ids[entry], return_inverse=True)
    good = np.bincount(which, index.block_tops[entry], len(keys))[which] * 1.0001 >= RETRIEVE
    posting, source2 = _expand(index.firsts, entry[good])
    keys, which = np.unique(passage[source[good]][source2] * len(index.ids) + index.items[posting], return_inverse=True)
    scores = np.bincount(which, index.impacts[posting], len(keys))
    keys, scores = keys[scores >= RETRIEVE], scores[scores >= RETRIEVE]
    return keys // len(index.ids), keys % len(index.ids), scores


def _share(runs: np.ndarray, hashes: np.ndarray) -> float:
    return float(np.isin(runs, hashes).mean()) if len(runs) else 1.0


def _search(part: pa.RecordBatch, indexes: list[Index]) -> list[tuple]:
    data, offsets = arrays.flat(part.column("text"))
    data = arrays.LOWER[data]
    begins, ends, firsts = arrays.words(data, offsets)
    hashes = arrays.span_hashes(data, begins, ends)
    return sorted(row for index in indexes for row in _held(hashes, firsts, index))


def _held(hashes: np.ndarray, firsts: np.ndarray, index: Index) -> list[tuple]:
    """The items of one index that each text holds, with its best passage."""
    half, sizes = index.passage // 2, np.diff(firsts)
    counts = np.maximum(-(-sizes // half) - 1, sizes > 0)
    doc = np.repeat(np.arange(len(sizes)), counts)
    first = firsts[doc] + half * (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts))
    last = np.minimum(first + index.passage, firsts[doc + 1])
    best: dict[tuple[int, int], tuple] = {}
    for p, item, score in zip(*(x.tolist() for x in retrieve(hashes, first, last, index)), strict=True):
        words = hashes[first[p] : last[p]]
        question, answer = index.parts[item]
        held = {n: arrays.ngrams(words, np.array([0, len(words)]), n)[0] for n in (1, 2, 3)}
        n_words = 3 if len(question) else 1
        shares = _share(question, held[n_words]), _share(answer, held[3])
        if min(shares) >= OVERLAP:
            row = (score, *shares, int(first[p] - firsts[doc[p]]), int(last[p] - firsts[doc[p]]))
            key = (int(doc[p]), item)
            best[key] = max(best.get(key, row), row)
    return [(d, int(index.ids[i]), *row) for (d, i), row in best.items()]


def leaks(docs: DataFrame, benchmark: DataFrame, index_items: int = INDEX_ITEMS) -> DataFrame:
    """One row per document and leaked item, with its best passage: word range, score and overlaps.

    Words are compared with A-Z lower-cased. Null and empty texts on either side match nothing. The
    corpus is read once for each ``index_items`` items; their number changes no result.
    """
    spark = docs.sparkSession
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    words = materialize(item_words(rows), "item_words")
    n_items, mean_words = words.agg(F.count("*"), F.avg("n_words")).first()
    terms = words.select("item_id", F.explode("terms").alias("term"))
    counts = materialize(terms.groupBy("term").agg(F.count("*").alias("items")), "item_word_counts")
    parts = -(-n_items // index_items)
    out = spark.createDataFrame([], SCHEMA)
    for k in range(parts):
        own = f"pmod(xxhash64(item_id), {parts}) = {k}"
        items = sorted(map(tuple, rows.where(own).collect()))
        items = [x for x in items if x[1].strip(" \t\n\r\v\f")]
        if items:
            found = counts.join(terms.where(own), "term", "left_semi").toArrow()
            term, holders = found["term"].to_numpy().view(np.uint64), found["items"].to_numpy()
            order = np.argsort(term)
            weights = Weights(n_items, mean_words, term[order], holders[order])
            out = out.unionByName(_against(docs, spark.sparkContext.broadcast(build(items, weights))))
    return out


def _against(docs: DataFrame, indexes) -> DataFrame:
    def search(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                found = _search(part, indexes.value)
                doc, *rest = zip(*found, strict=True) if found else [()] * 7
                kinds = [pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
                columns = [part.column("doc_id").take(pa.array(doc, pa.int64())), *map(pa.array, rest, kinds)]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(search, SCHEMA)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a test item, with the item and where it was found."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
