"""Which tokens of one tokenizer stand for which tokens of another, in every text of a corpus.

Both tokenizers cut the same bytes. Where two tokens end together, the text has a shared cut, and the
tokens between two cuts form a group. Cuts are found by divide and conquer: a common end near the
middle splits a stretch in two, and a stretch without one is a group.

Texts are encoded once: their ids are written, and both the counts and the result are made from those.

Tokens that end at the same cut are linked. The shorter of two linked tokens is the end of the longer
one, so the vocabularies alone bound the number of different links, whatever the corpus: the counts of
all links fit into memory and are sent to every task.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm import arrays
from feedweave.llm.tokens import TokenIds, default_tokenizer
from feedweave.session import materialize
from feedweave.sources.tables import read_table

#: Pieces of text whose ids a worker remembers for each tokenizer before it starts afresh.
REMEMBERED = 300_000
#: Bytes of text, or of its ids, that a task works on at once. Some dozen numbers of 64 bits for each exist meanwhile.
_AT_ONCE = 1 << 18
#: Link counts are added up in a task whenever so many have gathered.
_GATHERED = 1 << 19
#: Set in a written id whose token ends at a shared cut.
_CUT = np.uint32(1 << 31)


class PlainTokenIds(TokenIds):
    """As ``TokenIds``, but the strings of special tokens are ordinary text."""

    remembered = REMEMBERED

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.uint32)


class PieceIds(TokenIds):
    """Ids of whole texts, each beginning with a space, by a SentencePiece model that puts that space there.

    Pieces of text whose bytes the model changes have no ids.
    """

    remembered = REMEMBERED

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        spelled = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.bytes = [bytes([int(x[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", x) else x.replace("▁", " ").encode() for x in spelled]
        self.sizes = np.array([len(x) for x in self.bytes])
        # Some pieces hold a symbol and the carriage return behind it, so texts aren't cut there.
        self.starts = arrays.SPACE.copy()
        self.starts[[ord(c) for x in self.bytes for c in re.findall(rb"(?<=[^ ]) |(?<=.)[\t-\r]", x, re.DOTALL)]] = False
        self._forget()

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        space, found = self.model.piece_to_id("▁"), []
        for piece, ids in zip(pieces, self.model.encode([x.removeprefix(" ") for x in pieces], num_threads=1), strict=True):
            if piece[0] != " ":
                ids = ids[1:]  # other white space never joins the space put before it
            elif not ids:
                ids = [space]
            same = b"".join([self.bytes[i] for i in ids]) == piece.encode()
            found.append(array("I", ids).tobytes() if same else b"")
        return found


@lru_cache(maxsize=2)
def _tokenizers(first: str, second: str) -> tuple[TokenIds, TokenIds]:
    return PlainTokenIds(first), PieceIds(second)


def shared_cuts(a: np.ndarray, b: np.ndarray, a_firsts: np.ndarray, b_firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens, by number, that end together in ascending order.

    ``a`` and ``b`` are the ends of all tokens of texts in a row, and the others tell at which token each
    text begins. Both tokenizers' last tokens of a text end together. All stretches are split at once.
    """
    a0, a1, b0, b1 = a_firsts[:-1], a_firsts[1:] - 1, b_firsts[:-1], b_firsts[1:] - 1
    some = a0 <= a1
    found = [(a1[some], b1[some])]
    tried = np.zeros(len(a0), np.int64)
    while len(a0):
        # A stretch without further ends on either side, or without a common one, is a group.
        open_ = (a0 < a1) & (b0 < b1) & (tried <= a1 - a0 + 1)
        a0, a1, b0, b1, tried = (x[open_] for x in (a0, a1, b0, b1, tried))
        # Outwards from the middle, by turns to both sides.
        k = (a0 + a1) // 2 + np.where(tried & 1, tried + 1, -tried) // 2
        inside = (k >= a0) & (k < a1)
        k = np.where(inside, k, a0)
        at = np.searchsorted(b, a[k])
        hit = inside & (b[at] == a[k])
        cut, match = k[hit], at[hit]
        found.append((cut, match))
        a0, a1 = np.concatenate([a0[~hit], a0[hit], cut + 1]), np.concatenate([a1[~hit], cut, a1[hit]])
        b0, b1 = np.concatenate([b0[~hit], b0[hit], match + 1]), np.concatenate([b1[~hit], match, b1[hit]])
        tried = np.concatenate([tried[~hit] + 1, np.zeros(2 * len(cut), np.int64)])
    return tuple(np.sort(np.concatenate(x)) for x in zip(*found, strict=True))


class Aligned(NamedTuple):
    """Texts in a row: ids of both tokenizers, at which each text begins, and the shared cuts.

    Texts that have no tokens, or that the second tokenizer changes, have no ids.
    """

    a: np.ndarray
    b: np.ndarray
    a_firsts: np.ndarray
    b_firsts: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray

    def links(self) -> np.ndarray:
        """Both ids at each cut as one number."""
        return self.a[self.a_cuts].astype(np.int64) << 32 | self.b[self.b_cuts]

    def groups(self) -> list[str]:
        """Each text's groups, such as ``a1,a2|b1;a3|b2,b3``."""
        a_begins, b_begins = (np.append(0, x + 1) for x in (self.a_cuts, self.b_cuts))
        # Behind a group's tokens of the first tokenizer stand those of the second.
        a_at = np.arange(len(self.a)) + np.repeat(b_begins[:-1], np.diff(a_begins))
        b_at = np.arange(len(self.b)) + np.repeat(a_begins[1:], np.diff(b_begins))
        ids, between = np.empty(len(self.a) + len(self.b), np.int64), np.zeros(len(self.a) + len(self.b), np.int8)
        ids[a_at], ids[b_at] = self.a, self.b
        begins = self.a_firsts + self.b_firsts
        between[a_at[a_begins[:-1]]], between[b_at[b_begins[:-1]]] = 1, 2
        between[begins[:-1][np.diff(begins) > 0]] = 3
        marks = pa.array([",", ";", "|", ""]).take(pa.array(between))
        data, offsets = arrays.flat(pc.binary_join_element_wise(marks, pa.array(ids).cast(pa.string()), ""))
        raw, ends = data.tobytes(), offsets[begins].tolist()
        return [raw[i:j].decode() for i, j in zip(ends[:-1], ends[1:], strict=True)]


def aligned(texts: pa.Array, first: str, second: str) -> Aligned:
    """Encode texts, with a space before each, and find where tokens end together."""
    data, offsets = arrays.flat(pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), " "))
    own = []
    for tokenizer in _tokenizers(first, second):
        ids, firsts = tokenizer.encode(data, offsets)
        own.append((ids, firsts, tokenizer.sizes[ids]))
    keep = (np.diff(offsets) > 1) & np.logical_and(*(arrays.per_text(sizes, firsts) == np.diff(offsets) for _, firsts, sizes in own))
    if not keep.all():
        own = [(ids[x], np.append(0, np.cumsum(np.diff(firsts) * keep)), sizes[x]) for ids, firsts, sizes in own for x in [np.repeat(keep, np.diff(firsts))]]
    (a, a_firsts, a_sizes), (b, b_firsts, b_sizes) = own
    return Aligned(a, b, a_firsts, b_firsts, *shared_cuts(np.cumsum(a_sizes), np.cumsum(b_sizes), a_firsts, b_firsts))


def encoded(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per document doc_id and the ids of both tokenizers, ``a`` and ``b``, with the shared cuts marked."""

    def encode(batches):
        for batch in batches:
            for part in arrays.slices(batch, limit=_AT_ONCE):
                texts = aligned(part.column("text"), first, second)
                columns = [part.column("doc_id")]
                for ids, cuts, firsts in ((texts.a, texts.a_cuts, texts.a_firsts), (texts.b, texts.b_cuts, texts.b_firsts)):
                    ids = ids.astype(np.uint32)
                    ids[cuts] |= _CUT
                    raw, ends = ids.tobytes(), (4 * firsts).tolist()
                    columns.append(pa.array([raw[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a", "b"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, a binary, b binary")


def _read(part: pa.RecordBatch) -> Aligned:
    """The texts of ``encoded`` rows."""
    (a, a_firsts), (b, b_firsts) = ((data.view(np.uint32), offsets // 4) for data, offsets in map(arrays.flat, (part.column("a"), part.column("b"))))
    return Aligned(a & ~_CUT, b & ~_CUT, a_firsts, b_firsts, np.flatnonzero(a & _CUT), np.flatnonzero(b & _CUT))


def link_counts(texts: DataFrame) -> DataFrame:
    """How often each token of one tokenizer ends together with each of the other in ``encoded`` texts: a, b, n."""

    def add(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        links, which = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
        counts = np.zeros(len(links), np.int64)
        np.add.at(counts, which, np.concatenate([n for _, n in parts]))
        return links, counts

    def rows(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in add(parts)], ["link", "n"])

    def count(batches):
        _tokenizers.cache_clear()  # a worker that encoded before needs them no more
        parts, size = [], 0
        for batch in batches:
            for part in arrays.slices(batch, "a", _AT_ONCE):
                parts.append(np.unique(_read(part).links(), return_counts=True))
                size += len(parts[-1][0])
                if size > _GATHERED:
                    parts = [add(parts)]
                    size = len(parts[0][0])
                if size > _GATHERED // 2 and len(parts) == 1:
                    yield rows(parts)
                    parts, size = [], 0
        if parts:
            yield rows(parts)

    counts = texts.select("a", "b").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    return counts.select(F.shiftright("link", 32).cast("int").alias("a"), F.col("link").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n")


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per document its aligned groups, and how usual its links are in the whole corpus.

    ``first`` is a byte-level byte-pair file, ``second`` a SentencePiece model. Returns doc_id, n_a, n_b,
    n_groups, n_links, n_best (links that are the most frequent of their second token), count_sum (corpus
    counts of all links) and ``groups``, written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts
    that the second tokenizer doesn't keep byte for byte, have no tokens: zeros and ''. Repeated rows are
    documents of their own, and other columns are ignored.
    """
    written = materialize(encoded(docs, first, second), "encoded")
    counts = link_counts(written).toArrow()
    a, b, n = (counts.column(c).to_numpy().astype(np.int64) for c in ("a", "b", "n"))
    order = np.lexsort((b, a))
    most = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b, n)
    table = docs.sparkSession.sparkContext.broadcast(((a << 32 | b)[order], n[order], (n == most[b])[order]))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]

    def align(batches):
        known, counts, best = table.value
        for batch in batches:
            for part in arrays.slices(batch, "a", _AT_ONCE):
                texts = _read(part)
                at, firsts = np.searchsorted(known, texts.links()), np.searchsorted(texts.a_cuts, texts.a_firsts)
                n_groups = pa.array(np.diff(firsts))
                columns = [part.column("doc_id"), pa.array(np.diff(texts.a_firsts)), pa.array(np.diff(texts.b_firsts)), n_groups, n_groups]
                columns += [pa.array(arrays.per_text(x[at], firsts)) for x in (best, counts)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts.groups(), pa.string())], names)

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return written.mapInArrow(align, schema)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's alignment between the byte-level and the word-piece tokenizer, groups as a digest."""
    first, second = default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokens(read_table(spark, folder, "documents"), first, second).withColumn("groups_sha256", groups).drop("groups")
