"""Texts of an Arrow column as one flat byte array, with vectorised word, line and n-gram arithmetic.

The operators of this package run inside ``mapInArrow`` tasks. Each task walks its texts in slices
of about a megabyte, so its memory is bounded by the longest single text, not by the partition.
A word is a maximal run of bytes other than space and the ASCII controls 9 to 13. Words, lines and
n-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset at which each begins; a null text is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, size, int(offsets[0])), offsets - offsets[0]


def flat_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``flat``, but with one space for any white space between words, so that equal words make equal bytes."""
    data, offsets = flat(column)
    space = SPACE[data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    return np.where(space, np.uint8(32), data)[keep], np.append(0, np.cumsum(keep))[offsets]


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in order, cut so that each slice holds at most ``limit`` bytes of text or one row."""
    if not batch.num_rows:
        return
    _, offsets = flat(batch.column(text))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, in time linear in the data however the spans overlap."""
    global _powers
    if len(_powers[0]) <= len(data):
        size = max(2 * len(data), SLICE_BYTES) + 1
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    up, down = _powers
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64) * _STEP)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and at which word each text begins (one entry more than texts)."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = inside, inside
    begins = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    return begins, ends, np.searchsorted(begins, offsets)


def ngrams(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``size`` consecutive words that stays within one text."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = np.zeros(count, np.uint64)
    for k in range(size):
        runs = runs * _STEP + hashes[k : k + count]
    lengths = np.diff(firsts)
    last = np.repeat(firsts[1:], lengths)[:count]
    at = np.flatnonzero(np.arange(size, count + size) <= last)
    return mix(runs[at]), at


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two offsets."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def covered(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the spans."""
    depth = np.bincount(begins, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0
