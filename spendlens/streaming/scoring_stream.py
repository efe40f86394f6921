"""Scoring arriving accounts against fixed segment centroids and a fixed scaler.

The scaler and centroids are fitted beforehand in batch and enter the stream
as literals of one projection, so scoring is a stateless map.  Arriving rows
are de-duplicated on the account key in the state store (bounded by the
number of accounts), invalid rows go to a quarantine sink, and the file sink
with its checkpoint writes each account's score exactly once across
restarts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.operators.features import Scaler, scaled_columns
from spendlens.operators.kmeans import predict_column
from spendlens.sources.accounts import ACCOUNT_SCHEMA, spend_ok
from spendlens.streaming.spend_stream import file_stream


def score_columns(scaler: Scaler, centroids: np.ndarray, segments: list[int]) -> tuple:
    """(cluster, distance) expressions for raw account rows."""
    scaled = scaled_columns(scaler)
    near = predict_column(SPEND_FEATURES, centroids)
    seg_of = F.element_at(F.array(*[F.lit(int(s)) for s in segments]), near["cluster"] + 1)
    return scaled, seg_of, F.sqrt(near["d2"])


def start_scoring_stream(spark: SparkSession, folder: str, scaler: Scaler, centroids: np.ndarray,
                         segments: list[int], out_dir: str, once: bool = True,
                         pattern: str = "wholesale_accounts*.parquet"):
    """Start the scoring and quarantine queries; returns both StreamingQuery handles."""
    rows = file_stream(spark, folder, pattern, ACCOUNT_SCHEMA)
    scaled, seg_of, dist = score_columns(scaler, centroids, segments)
    good = rows.filter(spend_ok()).dropDuplicates(["account_id"])
    scored = good.select("account_id", *[scaled[c].alias(c) for c in SPEND_FEATURES]).select(
        "account_id", seg_of.alias("cluster"), dist.alias("distance"))
    trigger = {"availableNow": True} if once else {"processingTime": "30 seconds"}
    scores = (scored.writeStream.format("parquet").option("path", f"{out_dir}/scores")
              .option("checkpointLocation", f"{out_dir}/_checkpoints/scores").trigger(**trigger).start())
    bad = (rows.filter(~F.coalesce(spend_ok(), F.lit(False))).writeStream.format("parquet")
           .option("path", f"{out_dir}/quarantine")
           .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine").trigger(**trigger).start())
    return scores, bad


def scores_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Scores written so far, one row per account."""
    return spark.read.schema("account_id bigint, cluster int, distance double").parquet(f"{out_dir}/scores")
