"""Where jobs keep what they write: checkpoints, stores, exports and tables.

All durable output goes under the shared folder the cluster names in
``spark.checkpoint.dir``. A session without that setting is only accepted in
local mode (tests, a laptop), where a fresh folder is taken once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session.

    ``spark.checkpoint.dir`` when set; otherwise the context's checkpoint
    folder. Only a local session may have neither, and then gets a fresh
    folder as its checkpoint folder (core settings cannot change at run time).
    """
    sc = spark.sparkContext
    root = spark.conf.get(_SETTING, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_SETTING} to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedweave-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for one run of ``job``."""
    return f"{shared_dir(spark)}/feedweave/{job}/{uuid.uuid4().hex}"


def table_root(spark: SparkSession) -> str:
    """Folder holding the versioned data of catalog tables the jobs replace."""
    return f"{shared_dir(spark)}/feedweave/tables"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint, so a lost executor never
    forces a recomputation that could differ (sampled range bounds, row ids),
    but computes the input only once and gives a columnar, prunable re-read.
    """
    path = run_dir(df.sparkSession, f"stages/{label}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
