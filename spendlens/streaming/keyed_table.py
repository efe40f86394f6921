"""A table with one row per key that streams keep current.

Keys are spread over a fixed number of buckets by hash.  A batch writes new
files only for the buckets it touches, then a small list that names the files of
every bucket.  Readers take the newest complete list, so they see all of a batch
or nothing, and what they read doesn't grow with the number of batches.  A batch
that is replayed after a stop finds its list and changes nothing.  Older files
stay, for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _newest(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Batch number and name of the newest complete list, if any."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/lists")
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return None
    found = [f.getPath() for f in store.listStatus(folder)]
    done = [(int(p.getName().split("-")[0]), p.getName()) for p in found if store.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return max(done, default=None)


def _files(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder that holds each bucket; buckets without rows are absent."""
    newest = _newest(spark, path)
    if newest is None:
        return {}
    return {r["bucket"]: r["folder"] for r in spark.read.schema("bucket int, folder string").json(f"{path}/lists/{newest[1]}").collect()}


def _read(spark: SparkSession, path: str, folders: dict[int, str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/rows/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())])


def upsert(batch: DataFrame, batch_id: int, path: str, key: str, buckets: int = 16) -> None:
    """Put the rows of ``batch``, one for each ``key``, in place of those that the table at ``path`` has for the same keys.

    ``buckets`` must stay the same for the life of the table.
    """
    spark = batch.sparkSession
    newest = _newest(spark, path)
    if newest is not None and newest[0] >= batch_id:
        return
    rows = batch.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).persist()
    try:
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        folders = _files(spark, path)
        before = _read(spark, path, {b: f for b, f in folders.items() if b in touched}, batch.schema)
        kept = before.join(rows.select(key), key, "left_anti").select(*batch.columns).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
        folder = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        kept.unionByName(rows).repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/rows/{folder}")
    finally:
        rows.unpersist()
    folders |= dict.fromkeys(touched, folder)
    listed = spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1)
    listed.write.json(f"{path}/lists/{folder}")


def read_keyed(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table as of the last complete batch."""
    return _read(spark, path, _files(spark, path), schema)
