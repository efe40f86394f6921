"""Running annual category spend from a stream of invoice lines.

Lines are de-duplicated on ``line_id`` within a 60-day watermark on arrival
time (re-sent copies carry identical values), filtered to counted lines and
summed per account in Spark's state store.  Each micro-batch upserts the
accounts whose sums changed into the running table (see ``keyed_table``).
Progress, dedup state and aggregation state live in the checkpoint, so a
restarted query neither loses nor double-counts lines, and a replayed batch
changes nothing.
Uncounted lines go to a quarantine sink with their reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens import SPEND_FEATURES
from spendlens.sources.invoices import classify_lines, rollup_counted
from spendlens.streaming.keyed_table import read_keyed, upsert

INVOICE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("invoice_id", T.LongType()),
    T.StructField("account_id", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("amount_cents", T.LongType()), T.StructField("invoiced_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("source", T.StringType()),
    T.StructField("memo", T.StringType()),
])


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType) -> DataFrame:
    """Parquet tables of ``folder`` that match ``pattern``, files or folders of files, read as a stream as they arrive.

    All files found at a time form one batch, so a watermark, which only moves
    between batches, drops nothing because of the order of files.
    """
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{pattern}")


def start_spend_stream(spark: SparkSession, folder: str, labels: Sequence[tuple[str, str]], out_dir: str,
                       year: int = 2025, lateness: str = "60 days", once: bool = True,
                       pattern: str = "invoice_lines*.parquet"):
    """Start the rollup and quarantine queries; returns both StreamingQuery handles."""
    lines = file_stream(spark, folder, pattern, INVOICE_SCHEMA)
    tagged = classify_lines(lines, labels, year)
    counted = (tagged.filter(F.col("reason").isNull())
               .withWatermark("received_at", lateness)
               .dropDuplicatesWithinWatermark(["line_id"])
               .select("line_id", "account_id", "feature", "amount_cents"))
    sums = rollup_counted(counted, labels)
    trigger = {"availableNow": True} if once else {"processingTime": "30 seconds"}
    rollup = (sums.writeStream.outputMode("update").foreachBatch(lambda batch, number: upsert(batch, number, f"{out_dir}/accounts", "account_id"))
              .option("checkpointLocation", f"{out_dir}/_checkpoints/rollup").trigger(**trigger).start())
    quarantine = (tagged.filter(F.col("reason").isNotNull()).drop("feature").writeStream.format("parquet")
                  .option("path", f"{out_dir}/quarantine")
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine").trigger(**trigger).start())
    return rollup, quarantine


def running_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current per-account sums."""
    names = ["account_id", *SPEND_FEATURES, "n_lines", "total_cents"]
    return read_keyed(spark, f"{out_dir}/accounts", T.StructType([T.StructField(c, T.LongType()) for c in names]))


def run_to_end(queries) -> None:
    """Process all available input, then stop."""
    for q in queries:
        q.awaitTermination()
