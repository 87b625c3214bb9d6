"""Hard negatives compared with all scores of small tables of vectors made up for these tests."""

import math

import numpy as np
import pytest

from feedweave.llm import hard_negatives as hn
from feedweave.sources.tables import read_table

SCHEMA = "vec_id long, label int, vector array<long>, score string, row int, anchor string"


def plain(rows, anchors):
    """Brute force in exact integers."""
    rows = {(i, y, tuple(v)) for i, y, v in rows if None not in (i, y, v) and all(x is not None and abs(x) <= hn.LARGEST for x in v)}
    want = set()
    for a, label, v in {x for x in rows if x[0] in anchors}:
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, y) for i, y, w in rows if i != a)
        for s, p, _ in [x for x in scores if x[2] == label][:5]:
            fit = [x for x in scores if x[2] != label and -50 * s <= -100 * x[0] <= -95 * s]
            want |= {(a, p, k, i, -s, -t) for k, (t, i, _) in enumerate(fit[:3], start=1)}
    return want


def found(spark, rows, anchors, parts=4):
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(parts)
    got = hn.hard_negatives(table, table.where(table.vec_id.isin(*anchors))).collect()
    assert len(got) == len(set(got))
    return set(map(tuple, got))


@pytest.mark.parametrize("dims", [3, 20, 64])
def test_against_all_scores(spark, monkeypatch, dims):
    monkeypatch.setattr(hn, "BLOCK", 15)
    monkeypatch.setattr(hn, "_HELD", 4)
    rng = np.random.default_rng(dims)
    rows = [(k, int(rng.integers(4)), rng.integers(-6, 7, dims).tolist()) for k in range(400)]
    rows += rows[:20]  # copies
    rows += [(900, None, [1] * dims), (901, 1, None), (902, 1, [None] * dims), (None, 1, [1] * dims), (903, 1, [1]), (904, 2, []), (905, 0, [0] * dims)]
    rows += [(906, 1, [3] * (dims + 4)), (907, 3, [1 << 40] * dims), (908, 9, [5] * dims), (909, 1, [1 << 27] * dims)]
    anchors = [*range(0, 400, 10), *range(900, 910)]
    want = plain(rows, anchors)
    assert len(want) > 200
    assert found(spark, rows, anchors) == want


def test_few_rows(spark):
    assert found(spark, [(1, 1, [1, 2])], [2]) == set()
    assert found(spark, [(1, 1, [1, 2])], [1]) == set()
    assert found(spark, [(1, 1, [10, 0]), (2, 1, [10, 0]), (3, 2, [9, 1])], [1]) == {(1, 2, 1, 3, 100, 90)}


def test_landed_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [
        (r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding])
        for r in read_table(spark, folder, "embeddings").collect()
    ]
    want = plain(rows, {r[0] for r in rows if r[0] % 50 == 0})
    assert set(map(tuple, hn.embedding_negatives(spark, folder).collect())) == want
