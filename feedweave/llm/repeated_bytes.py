"""Removal of byte strings that occur earlier in the corpus, found by sorting suffixes to a fixed depth.

Suffixes are ordered by most-significant-digit passes of eight bytes each. After a pass only those
that still share all their digits go on, so the last pass leaves exactly the repeated windows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedweave.llm import arrays
from feedweave.llm.repeated_text import Units, Windows, byte_units, removed, spans_by_document
from feedweave.sources.tables import read_table

WINDOW = 100
_DIGIT = 8


def repeated_windows(data: np.ndarray, first: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``first`` whose next ``depth`` bytes occur at another of them, and a number per group."""
    padded = np.append(data, np.zeros(_DIGIT, np.uint8))
    digits = np.lib.stride_tricks.sliding_window_view(padded, _DIGIT)
    group = np.zeros(len(first), np.int64)
    for at in range(0, depth, _DIGIT):
        digit = digits[first + at].copy().view(">u8").ravel().astype(np.uint64)
        if at + _DIGIT > depth:
            digit >>= np.uint64(8 * (at + _DIGIT - depth))
        _, order = np.unique(digit, return_inverse=True)
        keys = group << 32 | order
        sorted_by = np.argsort(keys)
        keys = keys[sorted_by]
        new = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
        alone = new & np.append(new[1:], True) if len(keys) else new
        first, group = first[sorted_by[~alone]], (np.cumsum(new) - 1)[~alone]
    return first, group


def seen_earlier(data: np.ndarray, units: Units, doc: np.ndarray) -> np.ndarray:
    """Windows, by their first byte, that are not the first with their content."""
    row = np.repeat(np.arange(len(doc)), np.diff(units.firsts))
    first = np.flatnonzero(np.arange(len(data)) + WINDOW <= units.firsts[row + 1]) if len(data) else row
    first, group = repeated_windows(data, first, WINDOW)
    earliest = np.full(int(group.max()) + 1 if len(group) else 0, len(data))
    np.minimum.at(earliest, group, first)
    return np.sort(first[first > earliest[group]])


BYTES = Windows(byte_units, WINDOW, 24, within=True)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document n_bytes, n_removed, n_spans and kept_sha256, the hash of the bytes that stay.

    A byte goes if it lies in a 100-byte string that also begins earlier: in a document with a
    smaller id, or further up in the same one. Null, empty and short texts lose nothing.
    """

    def kept(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                data, offsets = arrays.flat(part.column("text"))
                gone = removed(part, offsets)
                begin = gone.copy()
                begin[1:] &= ~gone[:-1]
                begin[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
                counts = arrays.per_text(gone, offsets)
                ends = np.append(0, np.cumsum(np.diff(offsets) - counts)).tolist()
                rest = memoryview(data[~gone])
                sums = [hashlib.sha256(rest[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                columns = [part.column("doc_id"), *map(pa.array, (np.diff(offsets), counts, arrays.per_text(begin, offsets), sums))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = spans_by_document(docs, BYTES, seen_earlier)
    return found.mapInArrow(kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removal of the byte strings that occur earlier."""
    return remove_repeats(read_table(spark, folder, "documents"))
