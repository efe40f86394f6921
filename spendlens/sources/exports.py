"""Customer spend exports without account numbers.

Such an export has one line per customer and nothing that names the customer,
so a line is known by its place.  Each task numbers the lines of its own part of
a file; a table with one row per part says how many lines come before it.  No
line is moved or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.sources.accounts import ACCOUNT_SCHEMA
from spendlens.storage import scratch_path

EXPORT_SCHEMA = T.StructType([f for f in ACCOUNT_SCHEMA if f.name != "account_id"])


def import_keyless(spark: SparkSession, path: str, schema: T.StructType = EXPORT_SCHEMA, out_dir: str | None = None) -> DataFrame:
    """Read the CSV files in ``path`` and key every line by its position, ``row_id``.

    Positions count from 0 through the files in the order of their names,
    headers left out.  They don't depend on how lines are spread over files or
    how Spark splits these.  Empty fields are null, and equal lines stay
    separate rows.  Fails if a file's header differs from ``schema`` in any
    column, or if a line does not fit it.  The keyed table is written to
    ``out_dir`` and read back.
    """
    lines = (spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
             .csv(path).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                               F.monotonically_increasing_id().alias("_place")))
    parts = lines.groupBy("_file", "_block").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    keyed = lines.join(F.broadcast(parts), ["_file", "_block"]).select((F.col("_place") + F.col("_shift")).alias("row_id"), *schema.names)
    out_dir = out_dir or scratch_path(spark, "keyed_export")
    keyed.write.parquet(out_dir)
    return spark.read.parquet(out_dir)
