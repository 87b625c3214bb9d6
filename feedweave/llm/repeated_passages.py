"""Removal of word passages that an earlier document has, found with compressed full-text indexes.

Each index holds a few megabytes of text as the Burrows-Wheeler transform of its words in a wavelet
matrix. Backward search extends all windows by one word at a time and gives up those that match
nothing but themselves; what is left after the full window is repeated.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedweave.llm import arrays
from feedweave.llm.repeated_text import Units, Windows, removed, spans_by_document, word_units
from feedweave.sources.tables import read_table

WINDOW = 13


class FullTextIndex:
    """Counts and places of patterns of at most ``depth`` symbols in a text of small whole numbers."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.size = len(symbols)
        rank, reach = symbols.astype(np.int64), 1
        while reach < depth:
            after = np.append(rank[reach:], np.full(min(reach, self.size), -1))[: self.size]
            _, rank = np.unique(rank << 32 | (after + 1), return_inverse=True)
            reach *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.before = np.append(0, np.cumsum(np.bincount(symbols)))
        row = symbols[self.suffixes - 1]
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            counts = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((bit, packed, counts, len(ones) - int(counts[-1])))
            row = np.append(row[~ones], row[ones])

    def _rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each place."""
        begin = np.zeros(len(at), np.int64)
        for bit, packed, counts, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            for place in (begin, at := at.copy()) if bit == self.levels[0][0] else (begin, at):
                low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
                ones = counts[place >> 6] + np.bitwise_count(packed[place >> 6] & low)
                place[:] = np.where(one, zeros + ones, place - ones)
        return at - begin

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that begin with the symbol followed by each range's pattern."""
        return self.before[symbols] + self._rank(symbols, low), self.before[symbols] + self._rank(symbols, high)


def seen_in_earlier_document(data: np.ndarray, units: Units, doc: np.ndarray) -> np.ndarray:
    """Windows, by their first word, that also occur in a text of a smaller document id."""
    sizes = np.diff(units.firsts)
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, words = np.unique(arrays.span_hashes(data, units.begins, units.ends), return_inverse=True)
    # Symbol 0 ends each text, so that no match runs on into the next.
    text = np.zeros(len(words) + len(sizes), np.int64)
    text[np.arange(len(words)) + row] = words + 1
    index = FullTextIndex(text, WINDOW)
    first = np.flatnonzero(np.arange(len(words)) + WINDOW <= units.firsts[row + 1]) if len(words) else row
    last = first + row[first] + WINDOW - 1
    low, high = index.before[text[last]], index.before[text[last] + 1]
    for back in range(1, WINDOW):
        more = high - low > 1
        first, last = first[more], last[more]
        low, high = index.extend(text[last - back], low[more], high[more])
    more = high - low > 1
    first, low = first[more], low[more]
    lowest = np.full(index.size, np.iinfo(np.int64).max)
    np.minimum.at(lowest, low, doc[row[first]])
    return first[doc[row[first]] > lowest[low]]


WORDS = Windows(word_units, WINDOW, 4, within=False, flat=arrays.flat_words)


def remove_passages(docs: DataFrame) -> DataFrame:
    """Per document n_words, n_removed and kept_sha256, the hash of the kept words joined by spaces.

    A word goes if it lies in 13 consecutive words that a document with a smaller id has too. Null,
    empty and short texts lose nothing.
    """

    def kept(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                data, offsets = arrays.flat(part.column("text"))
                firsts = arrays.words(data, offsets)[2]
                gone = removed(part, firsts)
                raw, keep = data.tobytes(), (~gone).tolist()
                bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist(), firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)
                sums = [hashlib.sha256(b" ".join(compress(raw[a:b].split(), keep[c:d]))).hexdigest() for a, b, c, d in bounds]
                columns = [part.column("doc_id"), pa.array(np.diff(firsts)), pa.array(arrays.per_text(gone, firsts)), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256"])

    found = spans_by_document(docs, WORDS, seen_in_earlier_document)
    return found.mapInArrow(kept, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removal of the passages that earlier documents have."""
    return remove_passages(read_table(spark, folder, "documents"))
