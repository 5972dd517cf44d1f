"""Intermediate tables in a folder that all executors share, so that they survive the loss of any."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    On a single machine a new temporary folder takes its place where it is unset; a cluster has no such folder in common.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="newswire-shared-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared root and read it back.

    Cuts the lineage: what follows recomputes nothing of ``df`` when executors are
    lost.  The folder goes when the session's JVM ends.
    """
    return stored_until(df, name)[0]


def stored_until(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], object]]:
    """Like :func:`stored`, with a function that removes the folder once nothing will read it any more."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path), lambda: files.delete(target, True)
