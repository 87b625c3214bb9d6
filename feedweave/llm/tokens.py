"""Token counts and token ids of whole texts, encoding each distinct piece of text once.

A text's tokens are those of its pieces when it is cut where the tokenizer always cuts, so a worker
encodes a piece when it first meets it and afterwards only looks it up. Both functions need a
tokenizer that never joins the end of a word with the white space after it.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedweave.llm import arrays
from feedweave.sources.tables import read_table

LIMIT = 2048
#: Pieces a worker remembers for each tokenizer before it starts afresh.
REMEMBERED = 1_500_000

#: Splits text before byte pairs are merged, in the tokenizers that ``TokenIds`` reads.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def _counter(path: str) -> tuple[Tokenizer, dict[int, int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _pieces(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, which: np.ndarray) -> list[str]:
    raw = data.tobytes()
    return [raw[b:e].decode("utf-8", "replace") for b, e in zip(begins[which].tolist(), ends[which].tolist(), strict=True)]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Tokens per document for a tokenizer that drops white space: doc_id, n_bytes, n_tokens, over_limit.

    Each distinct word is encoded once per worker; its count is joined to the word's occurrences and
    summed per text, so token ids never exist as a column. Null and empty texts have 0 tokens.
    """

    def count(batches):
        encoder, known = _counter(tokenizer)
        for batch in batches:
            for part in arrays.slices(batch):
                data, offsets = arrays.flat(part.column("text"))
                begins, ends, firsts = arrays.words(data, offsets)
                distinct, at, which = np.unique(arrays.span_hashes(data, begins, ends), return_index=True, return_inverse=True)
                if len(known) > REMEMBERED:
                    known.clear()
                keys = distinct.tolist()
                new = [k for k, key in enumerate(keys) if key not in known]
                encoded = encoder.encode_batch_fast(_pieces(data, begins, ends, at[new]), add_special_tokens=False) if new else []
                known.update((keys[k], len(x)) for k, x in zip(new, encoded, strict=True))
                counts = np.fromiter((known[k] for k in keys), np.int64, len(keys))
                tokens = arrays.per_text(counts[which], firsts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(tokens), pa.array(tokens > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


class TokenIds:
    """Ids of whole texts by a byte-level byte-pair tokenizer file, special tokens in a text included."""

    remembered = REMEMBERED
    #: Bytes of white space that no token joins to what stands before them.
    starts = arrays.SPACE

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Vocabulary files spell each byte as one printable character: itself, or the next from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(x for x in range(256) if x not in plain)}
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.sizes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        """Start with no pieces: hashes in ascending order, and where in ``pool`` the ids of each are."""
        self.hashes, self.pool = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece. Those from white space to a word's end stay apart when joined, so they are encoded together."""
        found = [b""] * len(pieces)
        joined = [k for k, x in enumerate(pieces) if x[0] in " \t\n\r\v\f" and not x[-1].isspace()]
        ids = self._ids("".join(pieces[k] for k in joined))
        ends = np.cumsum(self.sizes[ids])
        cuts = np.searchsorted(ends, np.cumsum([len(pieces[k].encode()) for k in joined])) + 1
        begin = 0
        for k, end in zip(joined, cuts.tolist(), strict=True):
            found[k] = ids[begin:end].tobytes()
            begin = end
        for k in set(range(len(pieces))).difference(joined):
            found[k] = self._ids(pieces[k]).tobytes()
        return found

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Remember the ids of new pieces, whose hashes ascend."""
        found = self._encoded(pieces)
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins, at = len(self.pool) + np.cumsum(counts) - counts, np.searchsorted(self.hashes, hashes)
        self.pool = np.append(self.pool, np.frombuffer(b"".join(found), np.uint32))
        self.hashes, self.begins, self.counts = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.begins, begins), (self.counts, counts))
        )

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's ids begin (one entry more than texts)."""
        begins = piece_begins(data, offsets, self.starts)
        ends = np.append(begins[1:], len(data))
        distinct, at, which = np.unique(arrays.span_hashes(data, begins, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.remembered:
            self._forget()
        new = np.searchsorted(self.hashes, distinct) == np.searchsorted(self.hashes, distinct, "right")
        if new.any():
            self._learn(distinct[new], _pieces(data, begins, ends, at[new]))
        known = np.searchsorted(self.hashes, distinct)
        starts, counts = self.begins[known][which], self.counts[known][which].astype(np.int64)
        before = np.cumsum(counts) - counts
        ids = self.pool[np.repeat(starts - before, counts) + np.arange(counts.sum())]
        return ids, np.append(before, len(ids))[np.searchsorted(begins, offsets)]


@lru_cache(maxsize=4)
def token_ids(path: str) -> TokenIds:
    """The tokenizer of a file, read once per worker."""
    return TokenIds(path)


def piece_begins(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray = arrays.SPACE) -> np.ndarray:
    """Where pieces begin: at each text, and at ASCII white space in ``starts`` that follows anything but white space."""
    space = arrays.SPACE[data]
    last = space.copy()
    # The other characters that Unicode counts as white space, by their UTF-8 bytes.
    for lead, second, third in (
        (0xC2, (0x85, 0xA0), None),
        (0xE1, (0x9A,), (0x80,)),
        (0xE2, (0x80,), (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF)),
        (0xE2, (0x81,), (0x9F,)),
        (0xE3, (0x80,), (0x80,)),
    ):
        at = np.flatnonzero(data == lead)
        at = at[np.isin(data[at + 1], second)] + 1
        last[at if third is None else at[np.isin(data[at + 1], third)] + 1] = True
    begin = np.zeros(len(data) + 1, bool)
    begin[1:-1] = starts[data[1:]] & ~last[:-1]
    begin[offsets] = True
    return np.flatnonzero(begin[: len(data)])


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the lower-casing word tokenizer, and whether they exceed 2048."""
    return count_tokens(read_table(spark, folder, "documents"), default_tokenizer("word_bpe_49k.json"))
