"""Where jobs keep intermediate and output tables.

Everything goes to the shared folder named by ``spark.checkpoint.dir``.  A
session that names none uses a folder inside its SQL warehouse, which all
executors share as well; no machine-local temporary folder is ever used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate data."""
    context = spark.sparkContext._jsc.sc()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not context.getCheckpointDir().isEmpty():
        return context.getCheckpointDir().get().rstrip("/")
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if context.getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a checkpoint, which survives the loss of executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, key: str, rows_per_partition: int = 100_000, min_rows: int = 5_000) -> DataFrame:
    """Hash-partition ``df`` on ``key`` into enough partitions to keep every core busy.

    Iterative jobs scan their input many times, so it pays to fix the
    partitioning once: up to the default parallelism while each partition
    keeps at least ``min_rows`` rows, and more as the row count grows past
    ``rows_per_partition`` per core.  Hash partitioning on the key is
    deterministic, so a recomputed partition holds the same rows.
    """
    spark = df.sparkSession
    n = df.count()
    wide = min(spark.sparkContext.defaultParallelism, -(-n // min_rows))
    parts = max(1, wide, -(-n // rows_per_partition))
    return df.repartition(parts, key)


def shared_path(spark: SparkSession, name: str) -> str:
    """A stable folder under the shared folder, reused by later runs (e.g. a decision cache)."""
    return f"{checkpoint_root(spark)}/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
