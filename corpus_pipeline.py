"""From raw documents to packed training sequences, one written stage at a time.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with their columns; the
last returns where each document's tokens are packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.benchmark_leaks import leaks
from feedweave.llm.language import UNKNOWN, identify, train
from feedweave.llm.near_duplicates import near_duplicates
from feedweave.llm.packing import pack_documents
from feedweave.llm.repeated_lines import without_repeated_lines
from feedweave.llm.tokens import default_tokenizer
from feedweave.operators.joins import checked_join
from feedweave.session import materialize
from feedweave.sources.tables import read_table


def _packed_away(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and the document's others in one, so that no name can clash."""
    return docs.select(*used, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in used)).alias("others"))


def _unpacked(found: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them new."""
    return found.select(*(new[c].alias(c) if c in new else F.col(f"others.`{c}`") for c in docs.columns))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't in ``gone``. Few go, so their ids travel instead of all texts."""
    return checked_join(docs, materialize(gone, "gone"), "doc_id", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; those without text or letters go. ``lang`` becomes the one found."""
    found = identify(_packed_away(docs, "text"), train(docs), keep=["text", "others"])
    return _unpacked(found.where(F.col("lang_pred") != UNKNOWN), docs, text=F.col("text"), lang=F.col("lang_pred"))


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that came before; those with nothing left go."""
    found = without_repeated_lines(_packed_away(docs, "doc_id", "text"), keep=["others"]).where(F.col("kept").rlike(r"[^ \t\r\n]"))
    return _unpacked(found, docs, doc_id=F.col("doc_id"), text=F.col("kept"), n_chars=F.length("kept").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    first = near_duplicates(docs).groupBy("doc_id").agg(F.max("component_id").alias("first"))
    return _without(docs.where("doc_id IS NOT NULL"), first.where("first < doc_id").select("doc_id"))


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return _without(docs, leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct())


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    return pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order; each is written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
