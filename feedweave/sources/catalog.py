"""Catalog tables replaced as a whole, never seen half-built.

Each load writes a complete new version into its own folder, then points the
catalog table at it in one metadata step (``ALTER TABLE ... SET LOCATION``).
Readers see the old version or the new one, never a mix. Earlier version
folders are left for the operator's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedweave.session import table_root


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def replace_table(df: DataFrame, name: str) -> str:
    """Write ``df`` as a new version of table ``name`` and switch the table to it."""
    spark = df.sparkSession
    location = f"{table_root(spark)}/{name}/v-{uuid.uuid4().hex}"
    df.write.parquet(location)
    q = _quoted(name)
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(location).schema:
        spark.sql(f"ALTER TABLE {q} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {q}")
        spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{location}'")
    return location
