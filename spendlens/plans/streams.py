"""Streaming jobs run to the end of the available input.

Each job starts its Structured Streaming queries with an available-now
trigger, waits for them, and returns the table the sinks hold.  Outputs and
checkpoints go to ``out_dir`` (by default a fresh folder under the session's
shared checkpoint folder); running a job again on the same ``out_dir``
resumes from its checkpoints.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.functions.exprs import collect_bounded
from spendlens.operators.features import apply_scaler, fit_scaler
from spendlens.sources.accounts import accounts, category_labels, prior_labels, valid_accounts
from spendlens.storage import scratch_path
from spendlens.streaming import scoring_stream, spend_stream


def annual_spend_stream(spark: SparkSession, data_dir: str, year: int = 2025, out_dir: str | None = None) -> DataFrame:
    """Per-account annual category spend kept current from the invoice-line stream."""
    out_dir = out_dir or scratch_path(spark, "annual_spend_stream")
    labels = [(col, label) for _, col, label in category_labels(spark, data_dir)]
    queries = spend_stream.start_spend_stream(spark, data_dir, labels, out_dir, year)
    spend_stream.run_to_end(queries)
    return spend_stream.running_table(spark, out_dir)


def stream_segment_scoring(spark: SparkSession, data_dir: str, scheme: str = "k3",
                           out_dir: str | None = None) -> DataFrame:
    """Nearest fixed centroid for each valid account arriving on the account stream."""
    out_dir = out_dir or scratch_path(spark, "stream_segment_scoring")
    valid = valid_accounts(accounts(spark, data_dir))
    scaler = fit_scaler(valid)
    scaled = apply_scaler(valid, scaler, "account_id")
    rows = collect_bounded(scaled.join(prior_labels(spark, data_dir, scheme).select("account_id", "segment"), "account_id")
            .groupBy("segment").agg(*[F.avg(c).alias(c) for c in SPEND_FEATURES])
            .orderBy("segment"))
    centroids = np.array([[r[c] for c in SPEND_FEATURES] for r in rows])
    segments = [int(r["segment"]) for r in rows]
    queries = scoring_stream.start_scoring_stream(spark, data_dir, scaler, centroids, segments, out_dir)
    spend_stream.run_to_end(queries)
    return scoring_stream.scores_table(spark, out_dir)
