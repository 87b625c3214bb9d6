"""Influence, suggestions and cores compared with plain loops on small graphs made up for these tests."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedweave.operators import like_graph


def made_up_links(seed):
    """A graph with one popular user, a dense part, pairs of their own and users who like nobody."""
    rng = random.Random(seed)
    users = [f"u{k}" for k in range(60)] + ["é", "Zoe"]
    pairs = {(u, "star") for u in rng.sample(users, 40)} | {("star", "u1"), ("a", "b"), ("b", "a"), ("lone", "sink")}
    pairs |= {(a, b) for a in users[:9] for b in users[:9] if a != b and rng.random() < 0.7}
    return pairs | {tuple(rng.sample(users, 2)) for _ in range(120)}


@pytest.fixture(params=[1, 2])
def graph(spark, request):
    pairs = made_up_links(request.param)
    likes = [*pairs, *list(pairs)[:30], ("u1", "u1"), ("self", "self")]
    return pairs, like_graph.links(spark.createDataFrame(likes, "actor string, owner string").repartition(3))


def test_influence_solves_its_equation(graph):
    pairs, links = graph
    users = sorted({u for p in pairs for u in p})
    at, n = {u: k for k, u in enumerate(users)}, len(users)
    given = Counter(a for a, _ in pairs)
    passed = np.zeros((n, n))
    for a, o in pairs:
        passed[at[o], at[a]] = 1 / given[a]
    passed[:, [at[u] for u in users if not given[u]]] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = {r["handle"]: r for r in like_graph.influence(links).collect()}
    assert got.keys() == set(users)
    assert {u: r["likers"] for u, r in got.items()} == {u: sum(o == u for _, o in pairs) for u in users}
    assert max(abs(got[u]["score"] / want[at[u]] - 1) for u in users) < 1e-3


@pytest.mark.parametrize("followed", [100_000, 4])
def test_suggestions(graph, followed):
    pairs, links = graph
    liked = {}
    for a, o in pairs:
        liked.setdefault(a, set()).add(o)
    want = set()
    for user, own in liked.items():
        via = Counter(x for o in own for x in liked.get(o, ()) if x != user and x not in own)
        best = sorted(via.items(), key=lambda x: (-x[1], x[0].encode()))[:10]
        want |= {(user, k, x, n) for k, (x, n) in enumerate(best, start=1)}
    assert {tuple(r) for r in like_graph.suggestions(links, followed=followed).collect()} == want


def test_suggestions_from_many_blocks(spark, graph, monkeypatch):
    whole = set(map(tuple, like_graph.suggestions(graph[1]).collect()))
    monkeypatch.setattr(like_graph, "BLOCK", 7)
    monkeypatch.setattr(like_graph, "COUNTED", 500)
    assert whole and set(map(tuple, like_graph.suggestions(graph[1]).collect())) == whole


def test_handles_that_share_a_number(graph, monkeypatch):
    whole = set(map(tuple, like_graph.suggestions(graph[1]).collect()))
    monkeypatch.setattr(like_graph, "_short", lambda handle: F.length(handle).cast("long"))
    assert whole and set(map(tuple, like_graph.suggestions(graph[1]).collect())) == whole


def test_popular_users_are_looked_up_without_a_shuffle(graph):
    """Who is popular is known by then; the links need not meet by owner to be counted again."""
    plan = like_graph.suggestions(graph[1])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(owner" not in plan


def test_cores(graph):
    pairs, links = graph
    near = {}
    for a, o in pairs:
        near.setdefault(a, set()).add(o)
        near.setdefault(o, set()).add(a)
    want, left, k = {}, dict(near), 1
    while left:
        weak = [u for u in left if len(near[u] & left.keys()) < k]
        if not weak:
            k += 1
        for u in weak:
            want[u] = k - 1
            del left[u]
    assert {r["handle"]: (r["links"], r["core"]) for r in like_graph.cores(links).collect()} == {u: (len(near[u]), c) for u, c in want.items()}


@pytest.mark.parametrize("setting, value", [("TOGETHER", 3), ("SENT", 5)])
def test_cores_of_many_groups_and_users(spark, monkeypatch, setting, value):
    monkeypatch.setattr(like_graph, setting, value)
    pairs = [*itertools.combinations("abcd", 2), ("d", "e"), ("f", "e"), ("f", "d"), *((x, "star") for x in "aghij")]
    found = like_graph.cores(like_graph.links(spark.createDataFrame(pairs, "actor string, owner string"))).collect()
    assert {r["handle"]: r["core"] for r in found} == dict.fromkeys("abcd", 3) | dict.fromkeys("ef", 2) | dict.fromkeys(["star", *"ghij"], 1)


def test_cores_of_a_long_chain_take_few_jobs(spark):
    """Only the ends of a chain tell that it has no core of 2, and that has to pass along all of it."""
    links = like_graph.links(spark.createDataFrame([(f"u{k:03}", f"u{k + 1:03}") for k in range(300)], "actor string, owner string"))
    spark.sparkContext.setJobGroup("chain", "cores of a chain")
    try:
        found = like_graph.cores(links).collect()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("chain")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(found) == 301 and {r["core"] for r in found} == {1}
    assert len(jobs) < 60


def test_nobody_likes_anybody(spark):
    links = like_graph.links(spark.createDataFrame([("a", "a")], "actor string, owner string"))
    for job in (like_graph.influence, like_graph.suggestions, like_graph.cores):
        assert job(links).count() == 0
