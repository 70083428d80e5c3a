"""Session settings the operators are designed for, and checkpoint locations.

The operators rely on adaptive query execution: runtime broadcast of join
sides that turn out small (a size checked by Spark, not assumed), coalescing
of small shuffle partitions and splitting of skewed join partitions.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target partition size after a shuffle and per file split; with adaptive
    # coalescing, spark.sql.shuffle.partitions only needs to be an upper bound
    # (about total shuffled bytes / 128 MB at the largest scale).
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions_for(total_bytes: int, target_bytes: int = 128 << 20) -> int:
    """A shuffle partition count that keeps each partition near ``target_bytes``."""
    return max(1, -(-total_bytes // target_bytes))


def apply_recommended(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no such setting a fresh local folder is used; on a
    cluster the setting is required, since a machine-local folder would not be
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix="careops-")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))


def materialize(df):
    """Write a DataFrame to the reliable checkpoint folder and continue from it.

    Used where a multi-step job reuses an intermediate result many times: the
    plan is cut there, so later steps neither recompute nor re-plan it, and a
    lost executor does not force the earlier steps to run again.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write a DataFrame to the checkpoint folder as a table and continue from it.

    For loops whose result is the next round's input. A checkpoint passes on the
    size that Spark estimated for its plan, and a join's estimate is the product
    of its sides: its digits double in every round until they fill the driver's
    memory. A table's size is that of its files.
    """
    folder = new_run_dir(df.sparkSession, "tables")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
