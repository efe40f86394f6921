"""Reading corpus tables and keeping intermediate ones in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from spendlens.storage import scratch_path

FILTER_BITS = 1 << 26
BATCH_ROWS = 1000


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The written table cuts the lineage, survives lost executors, and lets later
    steps read only the columns they use.  Meanwhile rows go to Python in small
    batches, as texts and their shingles are long.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch)
    spark.conf.set(batch, batch_rows)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(batch, usual)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` wrote, once nothing will read them again, and let Spark drop the shuffle files of finished plans."""
    for table in tables:
        jvm, path = table.sparkSession._jvm, _folders.pop(table)
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
        jvm.System.gc()  # shuffle files go when their plans are collected


def only(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``rows`` whose ``node`` is among ``nodes``; a bitmap of fixed size drops most others before the join."""
    slot = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS)) + 1
    bits = nodes.select(slot.alias("slot")).groupBy(F.expr("bitmap_bucket_number(slot)").alias("part")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, int(bitmap_bit_position(slot) div 8) + 1, 1)")), 16, 10).cast("int")
    marked = (rows.withColumn("slot", slot).withColumn("part", F.expr("bitmap_bucket_number(slot)"))
              .join(F.broadcast(bits), "part")  # at most FILTER_BITS / 8 bytes
              .where(F.getbit(byte, F.expr("int(bitmap_bit_position(slot) % 8)")) == 1))
    return marked.select(rows.columns).join(nodes, "node", "left_semi")


def numbered(df: DataFrame, group: str, part: str, local: str) -> DataFrame:
    """Turn positions inside (task, group) into a gapless ``rank`` from 0 inside each group.

    ``part`` names the task that wrote a row and ``local`` counts the group's
    rows in that task from 0.  Only one row per (task, group) passes through
    the window, so a group that holds most rows is never gathered.  ``df`` must
    be a written table, so that both readings see the same numbers.
    """
    sizes = df.groupBy(part, group).agg((F.max(local) + 1).alias("_size"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(part, group, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    return df.join(bases, [part, group]).withColumn("rank", F.col("_base") + F.col(local)).drop("_base")


def _running(batches: Iterator[pa.RecordBatch], group: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    part, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        local = []
        for key in batch.column(group).to_pylist():
            local.append(seen.get(key, 0))
            seen[key] = local[-1] + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([part] * len(local), pa.int32()), pa.array(local, pa.int64())], names)


def ranked(df: DataFrame, group: str, name: str) -> DataFrame:
    """Add a gapless ``rank`` from 0 inside each ``group``, in no particular order.  ``group`` should have few values."""
    counted = df.mapInArrow(partial(_running, group=group, names=[*df.columns, "_part", "_local"]), StructType([*df.schema.fields, StructField("_part", IntegerType()), StructField("_local", LongType())]))
    return numbered(staged(counted, name), group, "_part", "_local").drop("_part", "_local")
