"""The graph of who likes whom: influence, suggestions and cores.

A user links to another by liking them at least once. Popular users have very many
links, so nothing here gathers all links of a user in one task, unless their number is bounded. All jobs
number the users in the order of their handles first and pack links into lists of small numbers, which
take far less room.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweave.operators.ordering import dense_index
from feedweave.session import materialize

#: Links to one user that a single task follows on to that user's own links.
FOLLOWED = 100_000
#: Users whose numbers share a block; a list of links stays within one.
BLOCK = 1 << 21
#: Ways from a user over a liked one to a third that a single task counts.
COUNTED = 2_000_000
#: Links of the users whose cores are looked for together.
TOGETHER = 1 << 20
#: Users for whom one number each is sent to every task; for more, these numbers are joined with the links.
SENT = 1 << 24


def links(likes: DataFrame) -> DataFrame:
    """``actor, owner``: who links to whom, each pair once and nobody to themselves."""
    return likes.where("actor != owner").select("actor", "owner").distinct()


def _short(handle: str) -> Column:
    """A number that may stand for a handle, as long as no other handle has it."""
    return F.xxhash64(handle)


def _numbered(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All users (handle, id), numbered in the order of handles, and the links between their numbers."""
    pairs = materialize(pairs, "links")
    handles = pairs.select(F.col("actor").alias("handle")).union(pairs.select("owner")).distinct()
    users = materialize(dense_index(handles, ["handle"]).select("handle", F.col("id").cast("long").alias("id")), "users")
    # Joined by short numbers, links take less room on their way than with both handles.
    unique = users.agg(F.count_distinct(_short("handle")) == F.count("*")).first()[0]
    key = _short if unique else F.col
    found = pairs.select(key("actor").alias("actor"), key("owner").alias("owner"))
    found = found.join(users.select(key("handle").alias("actor"), F.col("id").alias("a")), "actor")
    found = found.join(users.select(key("handle").alias("owner"), F.col("id").alias("o")), "owner")
    return users, materialize(found.select(F.col("a").alias("actor"), F.col("o").alias("owner")), "links")


def _lists(pairs: DataFrame) -> DataFrame:
    """``actor, block, owners``: whom a user links to, as places in a block of users."""
    block, place = F.expr(f"owner div {BLOCK}").cast("int"), F.expr(f"owner % {BLOCK}").cast("int")
    return pairs.groupBy("actor", block.alias("block")).agg(F.collect_list(place).alias("owners"))


def influence(pairs: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``handle, likers, score``: a user's share of all influence.

    A user passes ``damping`` of their score on to those they like, in equal parts; what users who like
    nobody would pass on is spread over all, as is the rest. Scores are passed on until none changes by
    more than ``tolerance`` of itself, which leaves them within ``damping / (1 - damping)`` times that
    of the solution.
    """
    named, pairs = _numbered(pairs)
    lists = materialize(_lists(pairs), "lists")
    outgoing = pairs.groupBy("actor").agg(F.count("*").alias("links"))
    incoming = pairs.groupBy("owner").agg(F.count("*").alias("likers"))
    users = outgoing.withColumnRenamed("actor", "handle").join(incoming.withColumnRenamed("owner", "handle"), "handle", "full")
    users = materialize(users.fillna(0), "users")
    n = users.count()
    if not n:
        return named.select("handle", F.lit(0).cast("long").alias("likers"), F.lit(0.0).alias("score"))
    scores = users.select("*", F.lit(1.0 / n).alias("score"))
    idle = scores.where("links = 0").count() / n
    while True:
        passed = lists.join(scores.where("links > 0").select(F.col("handle").alias("actor"), (F.col("score") / F.col("links")).alias("part")), "actor")
        passed = passed.select("block", "part", F.explode("owners").alias("place"))
        received = passed.groupBy((F.col("block").cast("long") * BLOCK + F.col("place")).alias("handle")).agg(F.sum("part").alias("received"))
        score = (1 - damping) / n + damping * (F.coalesce("received", F.lit(0.0)) + idle / n)
        scores = materialize(
            scores.withColumnRenamed("score", "before").join(received, "handle", "left").select("handle", "links", "likers", "before", score.alias("score")),
            "influence",
        )
        change, idle = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")), F.sum(F.when(F.col("links") == 0, F.col("score")).otherwise(0.0))).first()
        scores = scores.drop("before")
        if change <= tolerance:
            return scores.withColumnRenamed("handle", "id").join(named, "id").select("handle", "likers", "score")


def suggestions(pairs: DataFrame, size: int = 10, followed: int = FOLLOWED) -> DataFrame:
    """``user, rank, suggested, via``: those whom most of a user's liked ones like, and the user not yet.

    Of equals the smaller handle comes first. The links to a popular user are dealt out over several
    tasks, each of which gets that user's own links. These travel as lists and are counted where all lists
    for a user and a block of suggested ones meet, together with the links the user has already.
    """
    users, pairs = _numbered(pairs)
    lists = _lists(pairs)
    likers = pairs.groupBy(F.col("owner").alias("between")).agg(F.count("*").alias("likers"))
    # At most one row per ``followed`` links. Its stored size lets Spark send it to every task instead of shuffling the links.
    popular = likers.where(F.col("likers") > followed).select("between", F.ceil(F.col("likers") / followed).cast("int").alias("parts"))
    popular, parts = materialize(popular, "popular"), F.coalesce("parts", F.lit(1))
    first = pairs.select(F.col("actor").alias("user"), F.col("owner").alias("between")).join(popular, "between", "left")
    first = first.select("user", "between", F.pmod(F.xxhash64("user"), parts).cast("int").alias("part"))
    second = lists.withColumnRenamed("actor", "between").join(popular, "between", "left")
    second = second.select("between", "block", "owners", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    reached = first.join(second, ["between", "part"]).select("user", "block", "owners", F.lit(1).alias("way"))
    liked = lists.select(F.col("actor").alias("user"), "block", "owners", F.lit(None).cast("int").alias("way"))
    ways = pairs.groupBy(F.col("actor").alias("between")).agg(F.count("*").alias("links")).join(likers, "between")
    tasks = 1 + (ways.agg(F.sum(F.col("links") * F.col("likers"))).first()[0] or 0) // COUNTED
    met = reached.union(liked).repartition(max(tasks, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "user", "block")
    found = (
        met.select("user", "block", "way", F.explode("owners").alias("place"))
        .groupBy("user", "block", "place")
        .agg(F.count("way").alias("via"), F.count("*").alias("n"))
        .where("via = n")  # otherwise one of the lists was the user's own
        .select("user", (F.col("block").cast("long") * BLOCK + F.col("place")).alias("suggested"), "via")
        .where("user != suggested")
    )
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("via"), "suggested"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= size)
    named = best.join(users.toDF("name", "user"), "user").join(users.toDF("suggested_name", "suggested"), "suggested")
    return named.select(F.col("name").alias("user"), "rank", F.col("suggested_name").alias("suggested"), "via")


def _grouped(edges: DataFrame) -> DataFrame:
    """``users, links, others``: for each group of users who they are, how many links each has, and to whom.

    All are arrays of 32-bit numbers. A group has all links of its users, some ``TOGETHER`` of them.
    """

    def pack(group: pa.Table) -> pa.Table:
        user, other = (group.column(c).to_numpy() for c in ("user", "other"))
        users, links = np.unique(user, return_counts=True)
        found = {"users": users, "links": links.astype(np.int32), "others": other[np.argsort(user)]}
        return pa.table({c: pa.array([x.tobytes()], pa.binary()) for c, x in found.items()})

    groups = 1 + edges.count() // TOGETHER
    small = edges.select(F.col("user").cast("int"), F.col("other").cast("int"), F.pmod(F.xxhash64("user"), F.lit(groups)).alias("group"))
    return small.groupBy("group").applyInArrow(pack, "users binary, links binary, others binary")


def _lower(core: np.ndarray, users: np.ndarray, links: np.ndarray, others: np.ndarray) -> None:
    """Bring each of the users down to the highest k that k of their neighbours reach, until none of them changes."""
    firsts = np.cumsum(links) - links
    while True:
        enough = np.add.reduceat(core[others] >= np.repeat(core[users], links), firsts, dtype=np.int64)
        weak = enough < core[users]
        if not weak.any():
            return
        reach, n = core[others[np.repeat(weak, links)]], links[weak]
        begins = np.cumsum(n) - n
        reach = reach[np.lexsort((-reach, np.repeat(begins, n)))]
        place = np.arange(1, len(reach) + 1) - np.repeat(begins, n)
        core[users[weak]] = np.maximum.reduceat(np.minimum(reach, place), begins)


def _group_cores(edges: DataFrame, n: int) -> DataFrame:
    """``user, links, core`` of ``n`` users: tasks get all bounds and send back those that they lower."""
    groups = materialize(_grouped(edges), "groups")

    def read(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                yield tuple(np.frombuffer(c[k].as_buffer(), np.int32) for c in batch.columns)

    def lower(bounds: Broadcast):
        def task(batches):
            core = bounds.value.copy()
            for users, links, others in read(batches):
                before = core[users]
                _lower(core, users, links, others)
                less = users[core[users] < before]
                if len(less):
                    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (less, core[less])], ["users", "core"])

        return task

    core = np.zeros(n, np.int32)
    lowered = groups.select("users", "links").collect()
    while True:
        for users, values in lowered:
            core[np.frombuffer(users, np.int32)] = np.frombuffer(values, np.int32)
        bounds = edges.sparkSession.sparkContext.broadcast(core)
        lowered = groups.mapInArrow(lower(bounds), "users binary, core binary").collect()
        if not lowered:
            break
        bounds.destroy()

    def rows(batches):
        for users, links, _ in read(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (users.astype(np.int64), links.astype(np.int64), bounds.value[users])], ["user", "links", "core"])

    return groups.mapInArrow(rows, "user long, links long, core int")


def _joined_cores(edges: DataFrame) -> DataFrame:
    """``user, links, core`` of any number of users: bounds are joined with the links.

    Users with a core of 1 can't raise anybody's above it, so each round goes on with the links between the others.
    """
    users = materialize(edges.groupBy("user").agg(F.count("*").alias("links")).withColumn("core", F.col("links")), "cores")
    core = users.select("user", "core")
    settled = core.where("core <= 1")
    while True:
        core = core.where("core > 1")
        edges = edges.join(core.select("user"), "user", "left_semi").join(core.select(F.col("user").alias("other")), "other", "left_semi")
        edges = materialize(edges, "links")
        reached = (
            edges.join(core.withColumnsRenamed({"user": "other", "core": "reach"}), "other").join(core, "user")
            .groupBy("user", F.least("core", "reach").alias("reach")).agg(F.count("*").alias("n"))
        )
        downwards = Window.partitionBy("user").orderBy(F.desc("reach")).rowsBetween(Window.unboundedPreceding, 0)
        highest = reached.withColumn("k", F.least("reach", F.sum("n").over(downwards))).groupBy("user").agg(F.max("k").alias("k"))
        after = core.join(highest, "user", "left").select("user", F.greatest(F.coalesce("k", F.lit(1)), F.lit(1)).alias("core"), F.col("core").alias("before"))
        after = materialize(after, "cores")
        core = after.select("user", "core")
        settled = settled.union(core.where("core = 1"))
        if not after.where("core < before").limit(1).count():
            found = settled.union(core.where("core > 1"))
            return users.select("user", "links").join(found, "user").select("user", "links", F.col("core").cast("int").alias("core"))


def cores(pairs: DataFrame) -> DataFrame:
    """``handle, links, core``: the highest k for which a user is linked to k users of the k-core.

    The direction of likes doesn't matter. Each user starts with their number of links and comes down to
    the highest k that k of their neighbours still reach, until nobody changes.
    """
    users, pairs = _numbered(pairs)
    edges = materialize(pairs.union(pairs.select("owner", "actor")).toDF("user", "other").distinct(), "links")
    n = users.count()
    found = _group_cores(edges, n) if n <= SENT else _joined_cores(edges)
    return found.join(users.withColumnRenamed("id", "user"), "user").select("handle", "links", "core")
