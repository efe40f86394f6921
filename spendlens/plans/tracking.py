"""Jobs that follow segments into the current year.

``invoice_segments`` segments this year's accounts from their invoice lines
and measures agreement with last year's stored schemes; ``segment_drift``
scores this year's spend against last year's scaler and segment centroids
and counts how accounts move between segments.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.functions.exprs import collect_bounded
from spendlens.operators import agreement, silhouette
from spendlens.operators.features import apply_scaler, fit_scaler
from spendlens.operators.kmeans import FitSpec, fit_kmeans, label_rows, points_frame, predict_column
from spendlens.plans.inputs import ANNUAL_SPEND_ROLLUP_SQL, annual_spend, invoice_segment_features
from spendlens.plans.diagnostics import with_channel_label
from spendlens.sources.accounts import accounts, distinct_accounts, prior_labels, valid_accounts
from spendlens.storage import materialize, spread


def invoice_segments(spark: SparkSession, data_dir: str, ks: Sequence[int] = (2, 3, 4), seed: int = 42,
                     n_init: int = 20, year: int = 2025) -> DataFrame:
    """K-Means on this year's standardized invoice features, per K, with agreement to last year's scheme.

    One row per K: accounts, inertia, silhouette (squared distances), accounts also in the
    stored scheme ``k{K}`` and the ARI between the two labelings on them.
    """
    feats = materialize(invoice_segment_features(spark, data_dir, year))
    points = materialize(spread(points_frame(feats, "account_id", SPEND_FEATURES), "id"))
    fitted = fit_kmeans(points, [FitSpec(k, seed, 0, n_init) for k in ks], len(SPEND_FEATURES))
    cents = {f"k{k}": fitted[FitSpec(k, seed).name].centroids for k in ks}
    labels = materialize(label_rows(feats, "account_id", SPEND_FEATURES, cents, keep=SPEND_FEATURES))
    n_scored = labels.count()
    scores = {c: (s, n_scored) for c, s in silhouette.squared_silhouettes(labels, SPEND_FEATURES, list(cents)).items()}
    rows = []
    for k in ks:
        prior = prior_labels(spark, data_dir, f"k{k}").select("account_id", F.col("segment").alias("prior"))
        both = labels.select("account_id", F.col(f"k{k}").alias("current")).join(prior, "account_id")
        ari = agreement.adjusted_rand(both, "current", "prior").collect()
        n_both, value = (int(ari[0]["n"]), float(ari[0]["ari"])) if ari else (0, None)
        sil, n = scores.get(f"k{k}", (None, 0))
        rows.append((k, int(n), fitted[FitSpec(k, seed).name].inertia, sil, n_both, value))
    return spark.createDataFrame(rows, "k int, n bigint, inertia double, squared_silhouette double, n_matched bigint, "
                                       "ari_vs_prior double")


def segment_drift(spark: SparkSession, data_dir: str, scheme: str = "k3", year: int = 2025) -> DataFrame:
    """Movement between last year's stored segments and this year's nearest segment."""
    return _drift(spark, data_dir, scheme, year, by_channel=False)


def segment_drift_by_channel(spark: SparkSession, data_dir: str, scheme: str = "k3", year: int = 2025) -> DataFrame:
    """Segment movement split by channel label ('Unknown' for accounts without a known channel)."""
    return _drift(spark, data_dir, scheme, year, by_channel=True)


def _drift(spark: SparkSession, data_dir: str, scheme: str, year: int, by_channel: bool) -> DataFrame:
    """Movement between last year's stored segments and this year's nearest segment.

    Last year's scaler and per-segment centroids come from the snapshot and
    the stored scheme; this year's annual spend (accounts without a negative
    category sum) is scaled with that scaler and assigned to the nearest
    centroid.  One row per (prior_segment, current_segment) that occurs;
    accounts new this year have prior_segment NULL.  row_pct is the share
    of the prior segment's accounts (within the channel when split by it).
    """
    valid = valid_accounts(accounts(spark, data_dir))
    scaler = fit_scaler(valid)
    scaled = apply_scaler(valid, scaler, "account_id")
    prior = prior_labels(spark, data_dir, scheme).select("account_id", F.col("segment").alias("prior_segment"))
    rows = collect_bounded(scaled.join(prior, "account_id").groupBy("prior_segment")
            .agg(*[F.avg(c).alias(c) for c in SPEND_FEATURES]).orderBy("prior_segment"))
    segments = [int(r["prior_segment"]) for r in rows]
    centres = np.array([[r[c] for c in SPEND_FEATURES] for r in rows])
    spend = annual_spend(spark, data_dir, year)
    kept = spend.filter(F.least(*[F.col(c) for c in SPEND_FEATURES]) >= 0).select(
        "account_id", *[(F.col(c).cast("double") / F.lit(100.0)).alias(c) for c in SPEND_FEATURES])
    current = apply_scaler(kept, scaler, "account_id")
    near = predict_column(SPEND_FEATURES, centres)
    seg_of = F.element_at(F.array(*[F.lit(s) for s in segments]), near["cluster"] + 1)
    moved = current.select("account_id", seg_of.alias("current_segment")).join(prior, "account_id", "left")
    keys = ["prior_segment", "current_segment"]
    if by_channel:
        channels = distinct_accounts(accounts(spark, data_dir)).select("account_id", "channel")
        moved = with_channel_label(spark, data_dir, moved.join(channels, "account_id", "left"))
        keys = ["channel_label", *keys]
    cells = moved.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys[:-1]))
    return cells.select(*keys, "n", (F.lit(100.0) * F.col("n") / total).alias("row_pct"))


def drift_spend_change(spark: SparkSession, data_dir: str, scheme: str = "k3", year: int = 2025) -> DataFrame:
    """Per stored segment and category: mean spend last year and this year for accounts present in both.

    Last year's spend is the valid snapshot (whole units); this year's is the
    invoice rollup in cents divided by 100, accounts with a negative category
    sum left out.  One row per segment and feature with n accounts, both
    means and the change.
    """
    last = valid_accounts(accounts(spark, data_dir)).join(
        prior_labels(spark, data_dir, scheme).select("account_id", "segment"), "account_id")
    spend = annual_spend(spark, data_dir, year)
    this = spend.filter(F.least(*[F.col(c) for c in SPEND_FEATURES]) >= 0).select(
        "account_id", *[(F.col(c).cast("double") / F.lit(100.0)).alias(f"now_{c}") for c in SPEND_FEATURES])
    both = last.join(this, "account_id")
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in SPEND_FEATURES:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"last_{c}"), F.avg(f"now_{c}").alias(f"this_{c}")]
    wide = both.groupBy("segment").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"last_{c}").alias("mean_last"),
                              F.col(f"this_{c}").alias("mean_this")) for c in SPEND_FEATURES])
    long = wide.select("segment", "n", F.inline(rows))
    return long.withColumn("change", F.col("mean_this") - F.col("mean_last"))


# Reference SQL (DuckDB) for the spend change of scheme k3 between the snapshot and 2025 invoices.
DRIFT_SPEND_CHANGE_SQL = (
    "WITH valid AS (SELECT DISTINCT * FROM wholesale_accounts WHERE "
    + " AND ".join(f"{c} >= 0" for c in SPEND_FEATURES) + "), "
    + f"spend AS ({ANNUAL_SPEND_ROLLUP_SQL}), "
    + "this_year AS (SELECT * FROM spend WHERE least(" + ", ".join(SPEND_FEATURES) + ") >= 0), "
    + "both_ AS (SELECT p.segment, " + ", ".join(f"v.{c} AS l_{c}, t.{c} / 100.0 AS t_{c}" for c in SPEND_FEATURES)
    + " FROM valid v JOIN prior_segments p ON p.account_id = v.account_id AND p.scheme = 'k3'"
    + " JOIN this_year t ON t.account_id = v.account_id) "
    + " UNION ALL ".join(
        f"SELECT segment, count(*) AS n, '{c}' AS feature, avg(l_{c}) AS mean_last, avg(t_{c}) AS mean_this, "
        f"avg(t_{c}) - avg(l_{c}) AS change FROM both_ GROUP BY segment" for c in SPEND_FEATURES))
