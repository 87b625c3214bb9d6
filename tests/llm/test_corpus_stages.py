"""Stages of the corpus pipeline on landed documents with further columns and repeated rows made up here."""

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from feedweave.session import materialize
from feedweave.sources.tables import read_table


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.001"), "documents")
    clashing = {c: F.lit(k) for k, c in enumerate(["score", "lang_pred", "kept", "gone", "others", "n_removed", "token", "a b.c"])}
    docs = docs.withColumns(clashing)
    return docs.union(docs.where("doc_id % 10 = 0"))


def test_stages_keep_columns_and_repeated_rows(spark, data_dir, documents):
    docs = documents
    for name, stage in STAGES[:-1]:
        after = materialize(stage(spark, docs, os.path.join(data_dir, "sf0.001")), "stage")
        assert after.columns == documents.columns, name
        assert 0 < after.count() <= docs.count(), name
        copies = after.groupBy(*(F.col(f"`{c}`") for c in after.columns)).count()
        assert {tuple(r) for r in copies.select(F.col("doc_id") % 10 == 0, "count").distinct().collect()} == {(True, 2), (False, 1)}, name
        docs = after


def test_stages_without_documents(spark, data_dir, documents):
    for name, stage in STAGES:
        assert stage(spark, documents.where("false"), os.path.join(data_dir, "sf0.001")).count() == 0, name


@pytest.mark.parametrize("name", ["near duplicates", "benchmark"])
def test_texts_are_not_shuffled_to_leave_documents_out(spark, data_dir, documents, name):
    docs = materialize(documents, "documents")
    kept = dict(STAGES)[name](spark, docs, os.path.join(data_dir, "sf0.001"))
    assert 0 < kept.count() < docs.count()
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "LeftAnti" in plan


def test_first_of_each_group_stays_with_repeated_and_null_ids(spark, data_dir):
    # Texts made up for this test.
    one, two = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(1, one), (2, one), (2, one), (3, two), (4, one), (4, "alone"), (5, None), (6, two), (None, two)]
    kept = dict(STAGES)["near duplicates"](spark, spark.createDataFrame(rows, "doc_id long, text string"), data_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 4, 5]
