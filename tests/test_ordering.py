"""Global numbering and running sums: the single-task and distributed paths agree with brute force."""

import random

import pytest

from feedweave.operators.ordering import dense_index, running_sums


@pytest.mark.parametrize("bound", [0, 10_000_000])
def test_dense_index(spark, bound):
    rnd = random.Random(7)
    keys = rnd.sample(range(1_000_000), 5000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k bigint, v string").repartition(5)
    got = {r["k"]: r["id"] for r in dense_index(df, ["k"], "id", single_task_rows=bound).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


@pytest.mark.parametrize("bound", [0, 10_000_000])
def test_running_sums(spark, bound):
    rnd = random.Random(11)
    rows = [(i, rnd.randint(-5, 9), rnd.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "t bigint, a bigint, b bigint").repartition(7)
    got = {r["t"]: (r["r_a"], r["r_b"]) for r in running_sums(df, ["t"], ["a", "b"], "r_", single_task_rows=bound).collect()}
    ra = rb = 0
    for t, a, b in rows:
        ra += a
        rb += b
        assert got[t] == (ra, rb)


def test_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert dense_index(df, ["k"], single_task_rows=0).count() == 0
