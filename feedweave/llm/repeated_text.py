"""Finding text that repeats across a corpus without comparing documents with each other.

Every window of a fixed number of units (words or bytes) is filed under its anchor, the smallest
hash of the short runs of units in it. Equal windows have equal anchors, so only windows whose
anchor occurs elsewhere need their text compared, and all that could be equal meet in one place:

1. ``marked`` finds the anchors that occur more than once and joins them to their documents.
2. ``segments`` cuts out the text around them, one row for each stretch under one anchor.
3. ``compare`` streams these rows, sorted by anchor and then by document, through an index of a
   few megabytes at a time, which says which windows were seen before.
4. ``spans_by_document`` gathers the repeated spans.

Of the rows under one anchor only those that bring a new window stay in memory. An anchor that very
many documents have, such as one in a common notice, could still bring new windows with each of them,
since the text around it differs. Its text is therefore compared where it is cut out, and what is new
there goes on as one row for each window, dealt by a hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.llm import arrays

#: Text of one index, in bytes.
INDEX_BYTES = 3 << 20
#: Documents with one anchor from which on its windows are dealt out one by one.
COMMON = 1000
#: ``part`` is 0 for a stretch of text. Of common anchors it is the hash of a window, which is also the
#: body, or any number for a stretch known to repeat, which has an empty body.
_SEGMENT = "anchor long, part long, doc_id long, first long, windows int, body binary"


class Units(NamedTuple):
    """Texts as a row of units: where each begins and ends in the bytes, and the first of each text."""

    begins: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def word_units(data: np.ndarray, offsets: np.ndarray) -> Units:
    return Units(*arrays.words(data, offsets))


def byte_units(data: np.ndarray, offsets: np.ndarray) -> Units:
    at = np.arange(len(data) + 1)
    return Units(at[:-1], at[1:], offsets)


class Windows(NamedTuple):
    """Windows of ``size`` units, anchored by runs of ``run`` units."""

    units: Callable[[np.ndarray, np.ndarray], Units]
    size: int
    run: int
    within: bool  # whether a repeat inside one document counts
    flat: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] = arrays.flat  # reads texts so that equal windows are equal bytes


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours, in a number of passes that grows with its logarithm."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: reach - width], values[width - reach :]) if width > reach else values


class Stretches(NamedTuple):
    """Runs of neighbouring windows under one anchor; ``again`` if windows of one can equal each other."""

    anchor: np.ndarray
    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    again: np.ndarray


def _stretches(data: np.ndarray, units: Units, kind: Windows) -> Stretches:
    begins, ends, firsts = units
    count, width = len(begins) - kind.size + 1, kind.size - kind.run + 1
    if count <= 0:
        return Stretches(np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, bool))
    runs = arrays.span_hashes(data, begins[: count + width - 1], ends[kind.run - 1 :])
    low = _slide(runs, width, np.minimum)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    whole = text[:count] == text[kind.size - 1 :]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (low[1:] != low[:-1])
    stop = whole.copy()
    stop[:-1] &= ~whole[1:] | (low[1:] != low[:-1])
    first = np.flatnonzero(new)
    windows = np.flatnonzero(stop) - first + 1
    again = windows > width
    if kind.within and len(first):
        # An anchor's run that comes twice within one window: both are minima, with none in between.
        edge = np.zeros(width - 1, np.uint64)
        minima = np.flatnonzero(_slide(np.concatenate([edge, low, edge]), width, np.maximum) == runs)
        one, two = minima[:-1], minima[1:]
        twice = (runs[one] == runs[two]) & (two - one < width) & (text[one] == text[two + kind.run - 1])
        window = np.minimum(one[twice], firsts[text[one[twice]] + 1] - kind.size)
        window = window[window >= firsts[text[one[twice]]]]
        again[np.searchsorted(first, window, "right") - 1] = True
    return Stretches(low[first], text[first], first, windows, again)


def marked(docs: DataFrame, kind: Windows) -> DataFrame:
    """All documents (doc_id, text) with ``anchors``, those of their anchors that occur elsewhere too.

    ``common`` lists those of them that at least ``COMMON`` documents have.
    """

    def anchors(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                data, offsets = kind.flat(part.column("text"))
                anchor, text, _, _, again = _stretches(data, kind.units(data, offsets), kind)
                order = np.lexsort((anchor, text))
                anchor, text, again = anchor[order], text[order], again[order]
                begin = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))) if len(text) else text
                again = (np.diff(np.append(begin, len(text))) > 1) | (np.logical_or.reduceat(again, begin) if len(begin) else again)
                columns = [pa.array(anchor[begin].view(np.int64)), part.column("doc_id").take(pa.array(text[begin])), pa.array(again & kind.within)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "again"])

    # The same filter wherever texts are joined by id lets Spark shuffle them once.
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    found = texts.mapInArrow(anchors, "anchor long, doc_id long, again boolean")
    same = Window.partitionBy("anchor")
    shared = (
        found.select(
            "anchor", "doc_id", (F.max("doc_id").over(same) > F.min("doc_id").over(same)).alias("shared"), "again",
            (F.count("doc_id").over(same) >= COMMON).alias("common"),
        )
        .where("shared OR again")
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("anchors"), F.collect_list(F.when(F.col("common"), F.col("anchor"))).alias("common"))
    )
    return texts.join(shared, "doc_id", "left")


def _of_text(anchors: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """One number for an anchor together with the text it is in."""
    return arrays.mix(anchors + arrays.mix(texts.astype(np.uint64) + np.uint64(1)))


#: Given texts and their documents, earliest first: which windows, by first unit, were seen before.
Index = Callable[[np.ndarray, Units, np.ndarray], np.ndarray]


class Seen(NamedTuple):
    """What rows of text, sorted by anchor and document, repeat of earlier ones."""

    copied: np.ndarray  # rows that an earlier one has in full
    fresh: np.ndarray  # the other rows with text, by number
    data: np.ndarray  # their text
    units: Units
    windows: np.ndarray  # their windows that were seen before, by first unit


def _seen(anchor: np.ndarray, doc: np.ndarray, body: pa.Array, text: np.ndarray, kind: Windows, index: Index) -> Seen:
    codes = body.dictionary_encode().indices.to_numpy()
    earliest = np.full(codes.max() + 1, -1)
    earliest[codes[::-1]] = np.arange(len(codes))[::-1]
    origin = earliest[codes]
    copied = (origin < np.arange(len(codes))) & (anchor[origin] == anchor) & (kind.within | (doc[origin] < doc))
    fresh = np.flatnonzero(~copied & text)
    data, offsets = arrays.flat(body.take(pa.array(fresh)))
    units = kind.units(data, offsets)
    return Seen(copied, fresh, data, units, index(data, units, doc[fresh]) if len(fresh) else fresh)


def _spans(seen: Seen, sizes: np.ndarray, kind: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, begin and end of each repeated stretch of units."""
    copied, fresh, _, units, windows = seen
    inside = arrays.covered(windows, windows + kind.size, len(units.begins))
    row = np.repeat(np.arange(len(fresh)), np.diff(units.firsts))
    edge = np.flatnonzero(np.append(True, (inside[1:] != inside[:-1]) | (row[1:] != row[:-1]))) if len(row) else row
    stop = np.append(edge[1:], len(row))
    edge, stop = edge[inside[edge]], stop[inside[edge]]
    at, begin = np.append(np.flatnonzero(copied), fresh[row[edge]]), np.append(np.zeros(copied.sum(), np.int64), edge - units.firsts[row[edge]])
    return at, begin, np.append(sizes[copied], stop - units.firsts[row[edge]])


def _rows(*columns) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in _SEGMENT.split(", ")])


def _dealt(anchor: np.ndarray, doc: np.ndarray, first: np.ndarray, windows: np.ndarray, body: list[bytes], kind: Windows, index: Index) -> Iterator[pa.RecordBatch]:
    """Stretches under common anchors: those that repeat among these rows, and every window that is new here."""
    order = np.lexsort((first, doc, anchor))
    anchor, doc, first, windows = anchor[order], doc[order], first[order], windows[order]
    seen = _seen(anchor, doc, pa.array([body[i] for i in order], pa.binary()), np.ones(len(order), bool), kind, index)
    at, begin, end = _spans(seen, windows + kind.size - 1, kind)
    yield _rows(anchor[at], doc[at], doc[at], first[at] + begin, end - begin - kind.size + 1, [b""] * len(at))

    units = seen.units
    row = np.repeat(np.arange(len(seen.fresh)), np.diff(units.firsts))
    new = np.arange(len(row)) + kind.size <= units.firsts[row + 1]
    new[seen.windows] = False
    new = np.flatnonzero(new)
    hashes = arrays.span_hashes(arrays.span_hashes(seen.data, units.begins, units.ends), new, new + kind.size)
    at = seen.fresh[row[new]]
    place = first[at] + new - units.firsts[row[new]]
    # Equal windows of one document that touch cover one stretch, so they make one row.
    order = np.lexsort((place, hashes, doc[at]))
    hashes, at, place = hashes[order], at[order], place[order]
    apart = (hashes[1:] != hashes[:-1]) | (doc[at][1:] != doc[at][:-1]) | (place[1:] - place[:-1] > kind.size)
    begin, end = np.flatnonzero(np.append(True, apart)[: len(at)]), np.flatnonzero(np.append(apart, True)[: len(at)])
    hashes, at = hashes[begin], at[begin]
    raw = hashes.tobytes()
    bodies = [raw[k : k + 8] for k in range(0, len(raw), 8)]
    yield _rows(anchor[at], hashes.view(np.int64), doc[at], place[begin], place[end] - place[begin] + 1, bodies)


def segments(docs: DataFrame, kind: Windows, index: Index) -> DataFrame:
    """The text of every stretch of windows under a repeated anchor of ``marked`` documents."""

    def cut(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                data, offsets = kind.flat(part.column("text"))
                units = kind.units(data, offsets)
                anchor, text, first, windows, _ = _stretches(data, units, kind)
                own = _of_text(anchor, text)

                def listed(name, part=part, own=own):
                    lists = part.column(name)
                    wanted = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.uint64)
                    return np.isin(own, _of_text(wanted, owner))

                keep, common = np.flatnonzero(listed("anchors")), listed("common")
                anchor, text, first, windows, common = anchor[keep].view(np.int64), text[keep], first[keep], windows[keep], common[keep]
                raw = data.tobytes()
                begins, ends = units.begins[first].tolist(), units.ends[first + windows + kind.size - 2].tolist()
                body = [raw[b:e] for b, e in zip(begins, ends, strict=True)]
                doc, first = part.column("doc_id").to_numpy()[text], first - units.firsts[text]
                few, many = np.flatnonzero(~common), np.flatnonzero(common)
                yield _rows(anchor[few], np.zeros(len(few), np.int64), doc[few], first[few], windows[few], [body[i] for i in few])
                if len(many):
                    yield from _dealt(anchor[many], doc[many], first[many], windows[many], [body[i] for i in many], kind, index)

    return docs.where("anchors IS NOT NULL").mapInArrow(cut, _SEGMENT)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    rows, size = [], 0
    for batch in batches:
        for part in arrays.slices(batch, "body", INDEX_BYTES):
            rows.append(part)
            size += part.column("body").nbytes
            if size >= INDEX_BYTES:
                yield pa.Table.from_batches(rows)
                rows, size = [], 0
    if rows:
        yield pa.Table.from_batches(rows)


def compare(rows: DataFrame, kind: Windows, index: Index) -> DataFrame:
    """Spans of units (doc_id, begin, end) that lie in a window seen in an earlier row."""

    def search(batches):
        carried = None
        for block in _blocks(batches):
            held = carried.num_rows if carried else 0
            table = (pa.concat_tables([carried, block]) if held else block).combine_chunks()
            body = table["body"].combine_chunks()
            doc, anchor, dealt, first = (table[c].to_numpy() for c in ("doc_id", "anchor", "part", "first"))
            # A text that an earlier document has in full needs no search.
            seen = _seen(anchor, doc, body, dealt == 0, kind, index)
            known = np.diff(arrays.flat(body)[1]) == 0
            seen = seen._replace(copied=seen.copied | known)
            sizes = table["windows"].to_numpy().astype(np.int64) + kind.size - 1
            at, begin, end = _spans(seen, sizes, kind)
            own = at >= held
            at, begin, end = at[own], begin[own], end[own]
            yield pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(first[at] + begin), pa.array(first[at] + end)], ["doc_id", "begin", "end"])

            # The next block may go on with the last anchor: keep its rows that bring a new window.
            brings = ~seen.copied
            if kind.within:
                row = np.repeat(np.arange(len(seen.fresh)), np.diff(seen.units.firsts))
                repeats = np.bincount(row[seen.windows], minlength=len(seen.fresh))
                brings[seen.fresh] = repeats < sizes[seen.fresh] - kind.size + 1
            carried = table.take(pa.array(np.flatnonzero(brings & (anchor == anchor[-1]) & (dealt == dealt[-1]))))

    near = rows.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "doc_id", "first")
    return near.mapInArrow(search, "doc_id long, begin long, end long")


def spans_by_document(docs: DataFrame, kind: Windows, index: Index) -> DataFrame:
    """All documents (doc_id, text) with ``spans``, the repeated stretches of their units, or null.

    Rows with a null doc_id are left out.
    """
    known = marked(docs, kind)
    spans = compare(segments(known, kind, index), kind, index)
    found = spans.groupBy("doc_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    return known.select("doc_id", "text").join(found, "doc_id", "left")


def removed(part: pa.RecordBatch, firsts: np.ndarray) -> np.ndarray:
    """Which units of the texts lie in one of their spans."""
    begins, ends = part.column("begins"), part.column("ends")
    base = np.repeat(firsts[:-1], begins.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    values = [x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in (begins, ends)]
    return arrays.covered(base + values[0], base + values[1], int(firsts[-1]))
