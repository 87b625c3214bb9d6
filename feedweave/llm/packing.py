"""Packing documents into sequences of a fixed number of tokens, filling gaps exactly where possible.

Only lengths matter for packing and there are at most ``capacity`` of them, so the plan is made from
one count per length, whatever the number of documents. It takes the longest piece, looks for one,
two or three available lengths that fill the rest exactly, and otherwise takes the longest that
fits; each arrangement is repeated as often as the counts allow. Pieces are then numbered within
their length and find their place in the plan by that number.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave.llm import arrays
from feedweave.llm.tokens import LIMIT, default_tokenizer, token_ids
from feedweave.session import materialize
from feedweave.sources.tables import read_table

END = 0
#: Each length's pieces are numbered in so many groups at once.
GROUPS = 64


def cut(docs: DataFrame, tokenizer: str, capacity: int = LIMIT) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids_crc32.

    A document is its ids and one end id; null and empty texts are the end id alone. When one is
    cut, all pieces but the first are full.
    """

    def pieces(batches):
        encoder = token_ids(tokenizer)
        for batch in batches:
            for part in arrays.slices(batch):
                data, offsets = arrays.flat(part.column("text"))
                ids, firsts = encoder.encode(data, offsets)
                ids = np.insert(ids, firsts[1:], END).astype("<u4")
                firsts = firsts + np.arange(len(firsts))
                sizes = np.diff(firsts)
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                end = sizes[row] - (counts[row] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                raw = memoryview(ids).cast("B")
                sums = [zlib.crc32(raw[4 * b : 4 * e]) for b, e in zip((firsts[row] + start).tolist(), (firsts[row] + end).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(end - start), pa.array(sums, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _exact(available: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that add up to the gap, the longest first; else nothing."""
    if available[gap]:
        return (gap,)

    def pair(total: int) -> tuple[int, ...]:
        low = np.arange(1, total // 2 + 1)
        enough = (available[low] > (2 * low == total)) & (available[total - low] > 0)
        return (total - int(low[enough][0]), int(low[enough][0])) if enough.any() else ()

    if found := pair(gap):
        return found
    for longest in np.flatnonzero(available[: max(gap - 1, 0)])[::-1].tolist():
        if 3 * longest < gap:
            break
        available[longest] -= 1
        rest = pair(gap - longest)
        available[longest] += 1
        if rest:
            return (longest, *rest)
    return ()


def plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Arrangements of lengths and how often each is used, so that every counted piece is placed once."""
    left, out = counts.astype(np.int64).copy(), []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            lengths, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                found = _exact(left, gap)
                if not found:
                    fits = np.flatnonzero(left[: gap + 1])
                    if not len(fits):
                        break
                    found = (int(fits[-1]),)
                for length in found:
                    left[length] -= 1
                    gap -= length
                    lengths.append(length)
            used = np.bincount(lengths)
            kinds = np.flatnonzero(used)
            more = int((left[kinds] // used[kinds]).min())
            left[kinds] -= more * used[kinds]
            out.append((tuple(lengths), more + 1))
    return out


def pack(pieces: DataFrame, capacity: int = LIMIT) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences have no gaps.

    ``pieces`` must give the same rows each time it is read, as a written table does.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS))
    sizes = pieces.groupBy("length", group.alias("group")).count().toPandas().sort_values(["length", "group"])
    table = np.zeros((capacity + 1, GROUPS), np.int64)
    table[sizes["length"].to_numpy(int), sizes["group"].to_numpy(int)] = sizes["count"]
    before = (np.cumsum(table) - table.ravel()).reshape(table.shape)

    counts, filled = table.sum(1), np.cumsum(table.sum(1)) - table.sum(1)
    slots, sequence = [], 0
    for lengths, times in plan(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((filled[length], sequence, offset))
            filled[length] += times
            offset += length
        sequence += times
    first, base, offsets = np.array(sorted(slots), np.int64).reshape(-1, 3).T

    def place(batches):
        for batch in batches:
            length, group, number = (batch.column(c).to_numpy() for c in ("length", "_group", "_number"))
            rank = before[length, group] + number - 1
            slot = np.searchsorted(first, rank, "right") - 1
            columns = [*batch.columns[:5], pa.array(base[slot] + rank - first[slot]), pa.array(offsets[slot])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = (
        pieces.select("doc_id", "piece", "start", "length", "ids_crc32", group.cast("int").alias("_group"))
        .withColumn("_number", F.row_number().over(order).cast("long"))
    )
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = LIMIT) -> DataFrame:
    """Cut documents into pieces and pack them; the pieces are written once and read for both steps."""
    return pack(materialize(cut(docs, tokenizer, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer("byte_bpe_50k.json"))
