"""Where jobs keep intermediate and published data.

Everything lives under the folder named by the session's
``spark.checkpoint.dir``, which on a cluster is a shared file system. A local
temporary folder is taken only when that setting is absent (local runs and
tests).
"""

from __future__ import annotations

import datetime as dt
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the checkpoint root for one job run."""
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return posixpath.join(checkpoint_root(spark), "kiranalytics", *parts, f"{stamp}-{uuid.uuid4().hex[:8]}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Later reuse reads the written table (with column pruning and filter
    pushdown) instead of recomputing the lineage, and a lost executor does
    not force recomputation from the raw input.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)
