"""Questions about the graph of who likes whom, over the landed like log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweave.operators import like_graph
from feedweave.operators.likes import parse_likes
from feedweave.sources.tables import read_table


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return like_graph.links(parse_likes(read_table(spark, folder, "like_log")))


def like_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's influence: a like weighs more from an influential user who likes few others."""
    return like_graph.influence(_links(spark, folder))


def suggest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten users for everybody whom they have not liked yet, but those they like have."""
    return like_graph.suggestions(_links(spark, folder))


def like_cores(spark: SparkSession, folder: str) -> DataFrame:
    """How deep inside the tightly knit part of the like graph each user sits."""
    return like_graph.cores(_links(spark, folder))
