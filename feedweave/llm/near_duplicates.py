"""Documents that share most of their word 5-grams, joined with prefix filters under several orders.

Two sets with a Jaccard similarity of 0.8 share a token among the first fifth of each, whatever the
order of all tokens. Sharing one under a first order makes a candidate; it must also share one
under every further order before the sets are compared. All orders put rare tokens first.

A set with more than a fifth of tokens of its own can't be similar to any other. Most documents are left
out for that reason before anything else, so that only the others' texts and tokens travel.

Equal sets are joined as one. Similar sets only have to end up in one component, so candidates are
tried a few per set at a time, and pairs whose sets are connected by then need no comparison. When
few candidates are left, all of them are compared, so no link between components is lost.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave.llm import arrays
from feedweave.operators.joins import fits_broadcast
from feedweave.session import materialize
from feedweave.sources.tables import read_table

WORDS, PERCENT = 5, 80
#: Orders beyond the first that candidates must pass.
FURTHER_ORDERS = 2
#: Bits of the parity sketch that bounds from below in how many tokens two sets differ, and 64-bit
#: words of its outline, the same sketch folded to a size that can be joined with every token.
SKETCH, OUTLINE = 2048, 8
#: Candidates a set is compared with in one turn; the others wait for the next.
TRIED = 2
#: Counters that estimate how common a token is, and slots that tell whether it can occur twice at all.
#: Both are fixed in number and shared by all tokens; they only decide the order, never the result.
COUNTERS, SLOTS = 1 << 20, 1 << 27
_CHUNKS, _FLUSH = 64, 1 << 23
#: Of 256 tokens, those by which documents without relatives are found, how many of them meet in one
#: group, and how many a task gathers before it sends them.
WATCHED, MET, GATHERED = 90, 500_000, 1 << 22


class Rarity(NamedTuple):
    level: np.ndarray  # by counter: 0 for usual, else by powers of two
    twice: np.ndarray  # one bit per slot: whether more than one token occurrence fell there

    def unique(self, tokens: np.ndarray) -> np.ndarray:
        """Tokens that certainly occur in one document only."""
        slot = (tokens >> np.uint64(37)).astype(np.int64)
        return self.twice[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 0

    def prefix(self, tokens: np.ndarray, order: int) -> np.ndarray:
        """The tokens of a set of which a similar set must share one: rare ones first, ties by a hash per order."""
        if not len(tokens):
            return tokens
        count = len(tokens) - -(-len(tokens) * PERCENT // 100) + 1
        rank = np.where(self.unique(tokens), 0, self.level[(tokens >> np.uint64(44)).astype(np.int64)] + 1).astype(np.uint64)
        rank = rank << np.uint64(56) | arrays.mix(tokens + np.uint64(order)) >> np.uint64(8)
        return tokens[np.argpartition(rank, count - 1)[:count]]


def _shingles(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order, and where each text's begin."""
    data, offsets = arrays.flat(part.column("text"))
    data = arrays.LOWER[data]
    begins, ends, firsts = arrays.words(data, offsets)
    hashes = arrays.span_hashes(data, begins, ends)
    runs, at = arrays.ngrams(hashes, firsts, WORDS)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[at]
    for k in np.flatnonzero((np.diff(firsts) > 0) & (np.diff(firsts) < WORDS)):
        short = hashes[firsts[k] : firsts[k + 1]]
        runs = np.append(runs, arrays.ngrams(short, np.array([0, len(short)]), len(short))[0] + np.uint64(len(short)))
        text = np.append(text, k)
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])) if len(runs) else np.zeros(0, bool)
    return runs[new], np.searchsorted(text[new], np.arange(len(firsts)))


def _related(docs: DataFrame, tokens: int) -> DataFrame:
    """The doc_id of every document that may be similar to another, by the tokens that it alone has.

    ``tokens`` is how many all documents have. Only a fixed share of them is looked at, as 32-bit numbers
    in groups; that can leave a document in, but never out. Tasks send chunks of documents, which are
    numbered within their chunk, and get back the numbers of those with a token of their own.
    """
    groups = 1 + tokens * WATCHED // 256 // MET
    schema = "chunk long, part long, tokens binary, places binary, sets binary"

    def send(chunk: int, ids: list, sizes: list, keys: list, places: list) -> pa.RecordBatch:
        key, place = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(key)
        key, place = key[order], place[order]
        # Two of a kind tell that a token is shared, however common it is.
        keep = np.append([True, True], key[2:] != key[:-2])[: len(key)]
        key, place = key[keep], place[keep]
        cuts = np.searchsorted(key, np.arange(groups + 1, dtype=np.uint64) << np.uint64(32)).tolist()
        spans = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        low = key.astype(np.uint32)
        rows = [(chunk, k, low[a:b].tobytes(), place[a:b].tobytes(), None) for k, a, b in spans]
        rows.append((chunk, chunk % groups, None, None, np.concatenate([*ids, *sizes]).astype(np.int64).tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "part", "tokens", "places", "sets"])

    def scatter(batches):
        chunk, n, size, gathered = TaskContext.get().partitionId() << 32, 0, 0, ([], [], [], [])
        for batch in batches:
            for begin in range(0, batch.num_rows, 1 << 15):
                for part in arrays.slices(batch.slice(begin, 1 << 15)):
                    if n + part.num_rows > 1 << 16 or size > GATHERED:
                        yield send(chunk, *gathered)
                        chunk, n, size, gathered = chunk + 1, 0, 0, ([], [], [], [])
                    found, firsts = _shingles(part)
                    sizes = np.diff(firsts)
                    watched = (found >> np.uint64(56)) < WATCHED
                    place = np.repeat(np.arange(n, n + len(sizes)), sizes)[watched].astype(np.uint16)
                    found = found[watched]
                    key = (found >> np.uint64(32) & np.uint64(0xFFFFFF)) % np.uint64(groups) << np.uint64(32) | found & np.uint64(0xFFFFFFFF)
                    for rows, new in zip(gathered, (part.column("doc_id").to_numpy(), sizes, key, place), strict=True):
                        rows.append(new)
                    n, size = n + len(sizes), size + len(key)
        if n:
            yield send(chunk, *gathered)

    def meet(met: pa.Table) -> pa.Table:
        tokens, places = (met.column(c).to_pylist() for c in ("tokens", "places"))
        values = np.frombuffer(b"".join(x or b"" for x in tokens), np.uint32)
        _, at, counts = np.unique(values, return_index=True, return_counts=True)
        alone = np.zeros(len(values), bool)
        alone[at[counts == 1]] = True
        ends = np.cumsum([len(x or b"") // 4 for x in tokens])
        own = [np.frombuffer(x or b"", np.uint16)[y].tobytes() for x, y in zip(places, np.split(alone, ends[:-1]), strict=True)]
        return pa.table({"chunk": met.column("chunk"), "places": pa.array(own, pa.binary()), "sets": met.column("sets")})

    def judge(chunk: pa.Table) -> pa.Table:
        ids, sizes = np.frombuffer(b"".join(x for x in chunk.column("sets").to_pylist() if x), np.int64).reshape(2, -1)
        alone = np.bincount(np.frombuffer(b"".join(chunk.column("places").to_pylist()), np.uint16), minlength=len(ids))
        return pa.table({"doc_id": ids[(sizes > 0) & (100 * alone <= (100 - PERCENT) * sizes)]})

    met = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scatter, schema).groupBy("part").applyInArrow(meet, "chunk long, places binary, sets binary")
    return met.groupBy("chunk").applyInArrow(judge, "doc_id long").distinct()


def _rarity(texts: DataFrame) -> Rarity:
    """Count the tokens of all documents; tasks send bitmaps and sums, whose size doesn't depend on the texts."""
    width = SLOTS // _CHUNKS
    schema = "chunk int, once binary, twice binary, counts binary"

    def rows(chunks: dict[int, list[np.ndarray]]) -> pa.RecordBatch:
        parts = zip(*chunks.values(), strict=True) if chunks else ([], [], [])
        columns = [pa.array(chunks, pa.int32()), *(pa.array([x.tobytes() for x in part], pa.binary()) for part in parts)]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "once", "twice", "counts"])

    def tally(tokens: list[np.ndarray]) -> pa.RecordBatch:
        found = np.sort(np.concatenate(tokens))
        counts = np.bincount(found >> 7, minlength=COUNTERS).reshape(_CHUNKS, -1)
        again = found[1:][found[1:] == found[:-1]]
        chunks = {}
        for k in range(_CHUNKS):
            bits = []
            for slots in (found, again):
                flags = np.zeros(width, bool)
                flags[slots[slice(*np.searchsorted(slots, [k * width, (k + 1) * width]))] - k * width] = True
                bits.append(np.packbits(flags, bitorder="little"))
            chunks[k] = [*bits, counts[k]]
        return rows(chunks)

    def count(batches):
        tokens, size = [], 0
        for batch in batches:
            for part in arrays.slices(batch):
                tokens.append((_shingles(part)[0] >> np.uint64(37)).astype(np.int32))
                size += len(tokens[-1])
                if size > _FLUSH:
                    yield tally(tokens)
                    tokens, size = [], 0
        if size:
            yield tally(tokens)

    def add(batches):
        chunks: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for k in range(batch.num_rows):
                chunk, *raw = (c[k].as_py() for c in batch.columns)
                once, twice, counts = (np.frombuffer(x, kind) for x, kind in zip(raw, ("u1", "u1", "i8"), strict=True))
                if chunk in chunks:
                    before = chunks[chunk]
                    once, twice, counts = before[0] | once, before[1] | twice | before[0] & once, before[2] + counts
                chunks[chunk] = [once, twice, counts]
        yield rows(chunks)

    found = sorted(texts.mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).drop("once").collect())
    if not found:
        return Rarity(np.zeros(COUNTERS, np.uint8), np.zeros(SLOTS // 8, np.uint8))
    total = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in found])
    usual = total.mean() + 3 * np.sqrt(total.mean())
    level = np.ceil(np.log2(np.maximum(total - usual, 0) + 1)).astype(np.uint8)
    return Rarity(level, np.concatenate([np.frombuffer(r["twice"], np.uint8) for r in found]))


def _same(tokens: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A number per set that equal sets share."""
    sums = np.append(np.uint64(0), np.cumsum(arrays.mix(tokens)))
    return arrays.mix(sums[firsts[1:]] - sums[firsts[:-1]] + np.diff(firsts).astype(np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per document n_shingles and ``same``, a number that documents with equal sets share (null if empty)."""

    def describe(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                tokens, firsts = _shingles(part)
                sizes = np.diff(firsts)
                columns = [part.column("doc_id"), pa.array(sizes), pa.array(_same(tokens, firsts), mask=sizes == 0)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "same"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, same long")


def _candidates(docs: DataFrame, first: DataFrame, rarity) -> DataFrame:
    """Sets that share a token of their first prefix with another: node, tokens and the prefixes of all orders.

    Tokens of exactly the same sets lead to the same pairs, so a hash of those sets takes the place of all
    of them. ``first`` names the document (node) that stands for each set (same). ``alone`` counts the tokens
    that no other document has; the sketch and its outline cover the others.
    """

    def prefixes(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                tokens, firsts = _shingles(part)
                found = [rarity.value.prefix(tokens[a:b], 0) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
                same = np.repeat(_same(tokens, firsts), [len(x) for x in found])
                found = np.concatenate(found)
                shared = ~rarity.value.unique(found)
                yield pa.RecordBatch.from_arrays([pa.array(found[shared].view(np.int64)), pa.array(same[shared])], ["token", "same"])

    def orders(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                tokens, firsts = _shingles(part)
                rows = [tokens[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
                more = [np.concatenate([np.sort(rarity.value.prefix(x, k)) for k in range(1, FURTHER_ORDERS + 1)]) for x in rows]
                common = [x[~rarity.value.unique(x)] for x in rows]
                odd = [np.packbits(np.bincount(x.astype(np.int64) & (SKETCH - 1), minlength=SKETCH) & 1) for x in common]
                outline = np.bitwise_xor.reduce(np.stack(odd).view(np.int64).reshape(len(rows), -1, OUTLINE), 1)
                columns = [part.column("doc_id"), part.column("shared"), pa.array(np.diff(firsts))]
                columns += [pa.array([len(x) - len(y) for x, y in zip(rows, common, strict=True)], pa.int64())]
                columns += [pa.array([x.tobytes() for x in y], pa.binary()) for y in (odd, rows, more)]
                columns += [pa.array(outline[:, k]) for k in range(OUTLINE)]
                names = ["node", "shared", "size", "alone", "sketch", "tokens", "prefixes", *(f"outline{k}" for k in range(OUTLINE))]
                yield pa.RecordBatch.from_arrays(columns, names)

    token = Window.partitionBy("token")
    shared = (
        docs.mapInArrow(prefixes, "token long, same long")
        .distinct()
        .select(F.bit_xor(F.xxhash64("same")).over(token).alias("token"), "same", (F.max("same").over(token) > F.min("same").over(token)).alias("more"))
        .where("more")
        .select("token", "same")
        .distinct()
        .groupBy("same")
        .agg(F.collect_list("token").alias("shared"))
        .join(first, "same")
        .select(F.col("node").alias("doc_id"), "shared")
    )
    schema = "node long, shared array<long>, size long, alone long, sketch binary, tokens binary, prefixes binary"
    return docs.join(shared, "doc_id").mapInArrow(orders, schema + "".join(f", outline{k} long" for k in range(OUTLINE)))


def _all_pairs(known: DataFrame, sets: DataFrame) -> DataFrame:
    """Every pair (node, node2) of unconnected sets with a common token, but those that differ too much.

    The join itself checks sizes, tokens of one document only and outlines, so that many sets with
    common tokens but little else in common don't become rows.
    """
    narrow = ["size", "alone", *(f"outline{k}" for k in range(OUTLINE))]
    one = known.join(sets.select("node", *narrow), "node")
    two = one.withColumnsRenamed({c: f"{c}2" for c in ["node", "root", *narrow]})
    differ = " + ".join(["alone + alone2", *(f"bit_count(outline{k} ^ outline{k}2)" for k in range(OUTLINE))])
    near = f"{100 + PERCENT} * greatest({differ}, abs(size - size2)) <= {100 - PERCENT} * (size + size2)"
    return one.join(two, "token").where(f"root < root2 AND {near}").select("node", "node2")


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that may be similar by their sizes and sketches, with the least they differ by."""

    def bound(batches):
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, SKETCH // 64) for c in ("s1", "s2"))
            n1, n2, alone1, alone2 = (batch.column(c).to_numpy() for c in ("n1", "n2", "alone1", "alone2"))
            least = np.maximum(np.bitwise_count(one ^ two).sum(1, dtype=np.int64) + alone1 + alone2, abs(n1 - n2))
            keep = np.flatnonzero((100 + PERCENT) * least <= (100 - PERCENT) * (n1 + n2))
            rows = batch.select(["a", "b"]).take(pa.array(keep))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(least[keep])], ["a", "b", "least"])

    left = sets.select(F.col("node").alias("a"), F.col("size").alias("n1"), F.col("alone").alias("alone1"), F.col("sketch").alias("s1"))
    right = sets.select(F.col("node").alias("b"), F.col("size").alias("n2"), F.col("alone").alias("alone2"), F.col("sketch").alias("s2"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(bound, "a long, b long, least long")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that pass every further order and are similar."""

    def similar(batches):
        for batch in batches:
            keep = []
            for k in range(batch.num_rows):
                one, two, first, second = (np.frombuffer(batch.column(c)[k].as_buffer(), np.uint64) for c in ("t1", "t2", "p1", "p2"))
                orders = zip(np.split(first, FURTHER_ORDERS), np.split(second, FURTHER_ORDERS), strict=True)
                if not all(len(np.intersect1d(x, y, True)) for x, y in orders):
                    continue
                both = len(np.intersect1d(one, two, True))
                if 100 * both >= PERCENT * (len(one) + len(two) - both):
                    keep.append(k)
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(keep, pa.int64())) for c in ("a", "b")], ["a", "b"])

    pairs = materialize(pairs, "pairs")
    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if fits_broadcast(used):
        sets = sets.join(F.broadcast(used), "node", "left_semi")
    left = sets.select(F.col("node").alias("a"), F.col("tokens").alias("t1"), F.col("prefixes").alias("p1"))
    right = sets.select(F.col("node").alias("b"), F.col("tokens").alias("t2"), F.col("prefixes").alias("p2"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(similar, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (a, b) can reach: node, root.

    Every node is tied to its smallest neighbour, and so are that node's other neighbours, until
    only stars are left; the number of steps grows with the logarithm of the longest chain.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        edges = materialize(edges, "components")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == before:
            return edges
        before = state
        # Larger neighbours move to the smallest neighbour, then smaller ones do.
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("root > node").join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.where("node > root").distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        edges = small.where("node > root").distinct()


def _connect(sets: DataFrame) -> DataFrame:
    """Node and root of all sets that are similar to another, directly or through others."""
    spark = sets.sparkSession
    tokens = sets.select("node", (F.col("alone") / F.col("size")).alias("odd"), F.explode("shared").alias("token"))
    roots = spark.createDataFrame([], "node long, root long")
    turn, before = 0, None
    while True:
        known = tokens.join(roots, "node", "left").select("token", "node", "odd", F.coalesce("root", "node").alias("root"))
        # Pairs that share a token and are not connected yet.
        per_root = known.groupBy("token", "root").agg(F.count("*").alias("n"))
        counts = per_root.groupBy("token").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"), F.sum("n").alias("n"))
        left, size = counts.where("pairs > 0").agg(F.coalesce(F.sum("pairs"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not left:
            return roots
        last = left <= 4 * size or before is not None and left > 0.9 * before
        if last:
            pairs = _all_pairs(known.drop("odd"), sets)
            pairs = pairs.select(F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b")).distinct()
        else:
            # Each set tries the one before it in a random order, and one with few tokens of its own:
            # changed copies are often nearer to their original than to each other. Both are new each turn.
            place = F.struct("node", "root")
            before_it = F.lag(place).over(Window.partitionBy("token").orderBy(F.xxhash64("node", F.lit(turn))))
            plain = F.nth_value(place, turn + 1).over(Window.partitionBy("token").orderBy("odd", "node").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            tries = known.select("node", "root", F.array(before_it, plain).alias("tried")).select("node", "root", F.explode("tried").alias("other"))
            pairs = tries.where("root != other.root").select(F.col("other.node").alias("a"), F.col("node").alias("b")).distinct()
        pairs = _possible(pairs, sets)
        if not last:
            nearest = Window.partitionBy("b").orderBy("least", F.xxhash64("a", F.lit(turn)))
            pairs = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= TRIED)
        roots = components(_links(pairs.select("a", "b"), sets).union(roots.select("node", "root")))
        if last:
            return roots
        turn, before = turn + 1, left


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document n_shingles and component_id, the smallest doc_id reachable through similar documents.

    Null and wordless texts have no shingles and are alone; a text of fewer than five words is one
    shingle. Rows with a null doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    found = materialize(shingle_sets(docs), "shingle_sets")
    first = found.where("same IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("node"))
    related = materialize(_related(docs, found.agg(F.sum("n_shingles")).first()[0] or 0), "related")
    if fits_broadcast(related):
        docs = docs.join(F.broadcast(related), "doc_id", "left_semi")
    else:
        docs = materialize(docs.join(related, "doc_id", "left_semi"), "related")
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(docs))
    roots = _connect(materialize(_candidates(docs, first, rarity), "candidates"))
    return (
        found.join(first, "same", "left")
        .join(roots, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "node", "doc_id").alias("component_id"))
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))
