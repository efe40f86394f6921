"""Jobs over stored segment labels: sizes, profiles, separation, crosstabs,
naming, agreement between schemes, silhouettes, alignment and fingerprints.

Labels come from ``prior_segments`` (one row per account and scheme) joined
to valid accounts on ``account_id``; unlabelled accounts are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.functions.exprs import bounded_broadcast, collect_bounded
from spendlens.operators import agreement, profile, silhouette
from spendlens.operators.features import apply_scaler, fit_scaler
from spendlens.operators.fingerprint import fingerprint
from spendlens.plans.diagnostics import LOOKUP_ROWS, with_channel_label
from spendlens.storage import materialize, scratch_path
from spendlens.sources.accounts import (
    accounts, category_labels, context_labels, labelled_accounts, prior_labels, read_table,
    valid_accounts)


def code_table(spark, data_dir, context):
    """(code, label) decoding of one context column, broadcast after a size check."""
    return bounded_broadcast(context_labels(spark, data_dir, context), LOOKUP_ROWS)


def category_table(spark, data_dir) -> DataFrame:
    """(position, category) labels of the spend categories."""
    rows = [(p, lab) for p, _, lab in category_labels(spark, data_dir)]
    return spark.createDataFrame(rows, "position int, category string")


def cluster_sizes(spark: SparkSession, data_dir: str, scheme: str = "k2") -> DataFrame:
    """Accounts and percent per segment of a stored scheme."""
    return profile.cluster_sizes(labelled_accounts(spark, data_dir, scheme))


def cluster_profiles(spark: SparkSession, data_dir: str, scheme: str = "k2") -> DataFrame:
    """Rounded mean and median raw spend per segment and category."""
    return profile.cluster_profiles(labelled_accounts(spark, data_dir, scheme))


def profile_segments(spark: SparkSession, data_dir: str, scheme: str = "k2", out_dir: str | None = None) -> DataFrame:
    """Size, share, mean and median per segment and category.

    Written beside it: sizes, feature ranking, channel and region crosstabs,
    and the summary of scheme k3 when that is not the one profiled.
    """
    rows = materialize(labelled_accounts(spark, data_dir, scheme))
    out_dir = out_dir or scratch_path(spark, "profile_segments")
    tables = {"profiles": profile.profile_segments(rows), "sizes": profile.cluster_sizes(rows),
              "separation": profile.feature_separation(rows), "crosstabs": _crosstabs(spark, data_dir, rows)}
    if scheme != "k3":
        tables["secondary"] = secondary_profile(spark, data_dir, "k3", scheme)
    for name, table in tables.items():
        table.write.parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/profiles")


def feature_separation(spark: SparkSession, data_dir: str, scheme: str = "k2") -> DataFrame:
    """One-way ANOVA F, p-value and eta squared per category, ranked."""
    return profile.feature_separation(labelled_accounts(spark, data_dir, scheme))


def _means(spark, data_dir, scheme):
    rows = labelled_accounts(spark, data_dir, scheme)
    return profile.segment_stats(rows, medians=False).select("segment", "feature", "position", "mean")


def spend_gap(spark: SparkSession, data_dir: str, scheme: str = "k2") -> DataFrame:
    """Per-category gap between the highest- and lowest-spending segments."""
    return profile.spend_gap(_means(spark, data_dir, scheme))


def _crosstabs(spark, data_dir, rows: DataFrame) -> DataFrame:
    return profile.context_crosstab(rows, code_table(spark, data_dir, "channel"), "channel").unionByName(
        profile.context_crosstab(rows, code_table(spark, data_dir, "region"), "region"))


def context_crosstab(spark: SparkSession, data_dir: str, scheme: str = "k2") -> DataFrame:
    """Segment x channel and segment x region counts with row percents."""
    return _crosstabs(spark, data_dir, labelled_accounts(spark, data_dir, scheme))


def context_alignment(spark: SparkSession, data_dir: str, scheme: str = "k2", threshold: float = 70.0) -> DataFrame:
    """Majority channel and share per segment, and whether segments mirror the channel split."""
    rows = labelled_accounts(spark, data_dir, scheme)
    return profile.context_alignment(rows, code_table(spark, data_dir, "channel"), threshold=threshold)


def secondary_profile(spark: SparkSession, data_dir: str, other: str = "k3", selected: str = "k2") -> DataFrame:
    """Sizes and rounded mean spend of an alternative scheme; empty when it is the selected one."""
    rows = labelled_accounts(spark, data_dir, other)
    out = profile.secondary_profile(rows)
    return out.limit(0) if other == selected else out


def name_segments(spark: SparkSession, data_dir: str, scheme: str = "k2") -> DataFrame:
    """Name, size, share, leading categories, majority channel, total and tier per segment."""
    rows = labelled_accounts(spark, data_dir, scheme)
    return profile.name_segments(rows, code_table(spark, data_dir, "channel"), category_table(spark, data_dir))


def segment_actions(spark: SparkSession, data_dir: str, scheme: str = "k2") -> DataFrame:
    """Business action rule matched to each named segment."""
    named = name_segments(spark, data_dir, scheme)
    rules = bounded_broadcast(read_table(spark, data_dir, "segment_rules"), LOOKUP_ROWS)
    return profile.segment_actions(named, rules)


def segment_targets(spark: SparkSession, data_dir: str, scheme: str = "k2") -> DataFrame:
    """Lead and cross-sell categories per segment; most and least valuable segment."""
    return profile.segment_targets(_means(spark, data_dir, scheme), category_table(spark, data_dir))


def _two_schemes(spark, data_dir, scheme_a, scheme_b) -> DataFrame:
    keys = valid_accounts(accounts(spark, data_dir)).select("account_id", "channel")
    a = prior_labels(spark, data_dir, scheme_a).select("account_id", F.col("segment").alias("segment_a"))
    b = prior_labels(spark, data_dir, scheme_b).select("account_id", F.col("segment").alias("segment_b"))
    return keys.join(a, "account_id").join(b, "account_id")


def adjusted_rand(spark: SparkSession, data_dir: str, scheme_a: str = "k2", scheme_b: str = "k3") -> DataFrame:
    """ARI of two stored schemes over all accounts labelled in both, and within each channel."""
    rows = with_channel_label(spark, data_dir, _two_schemes(spark, data_dir, scheme_a, scheme_b))
    per_channel = agreement.adjusted_rand(rows, "segment_a", "segment_b", ["channel_label"])
    overall = agreement.adjusted_rand(rows.withColumn("channel_label", F.lit("All")), "segment_a", "segment_b",
                                      ["channel_label"])
    return per_channel.unionByName(overall)


def label_contingency(spark: SparkSession, data_dir: str, scheme_a: str = "k2", scheme_b: str = "k3") -> DataFrame:
    """How accounts move between two stored schemes: cell counts with row and column percents."""
    return agreement.label_contingency(_two_schemes(spark, data_dir, scheme_a, scheme_b), "segment_a", "segment_b")


def bootstrap_weights(spark: SparkSession, data_dir: str, replicates: int = 50) -> DataFrame:
    """Poisson(1) weights per replicate and valid account; 0 marks out-of-bag."""
    keys = valid_accounts(accounts(spark, data_dir)).select("account_id")
    return agreement.bootstrap_weights(keys, "account_id", replicates)


def oob_ari_summary(spark: SparkSession, data_dir: str, scheme_a: str = "k2", scheme_b: str = "k3",
                    replicates: int = 50, threshold: float = 0.75) -> DataFrame:
    """ARI of two schemes on each replicate's out-of-bag accounts, summarised over replicates.

    Replicates with fewer than 2K out-of-bag accounts (K = segments of the
    second scheme) are skipped.
    """
    rows = _two_schemes(spark, data_dir, scheme_a, scheme_b)
    k = rows.agg(F.count_distinct("segment_b")).collect()[0][0]
    reps = rows.select("segment_a", "segment_b", "account_id",
                       F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    oob = reps.filter(agreement.out_of_bag(F.col("replicate"), F.col("account_id")))
    ari = agreement.adjusted_rand(oob, "segment_a", "segment_b", ["replicate"]).filter(F.col("n") >= 2 * k)
    return agreement.summarize_ari(ari, "ari", threshold=threshold)


def _scaled_labelled(spark, data_dir, schemes: list[str] | None):
    """Scaled valid accounts with one label column per scheme (NULL where unlabelled)."""
    valid = valid_accounts(accounts(spark, data_dir))
    scaled = apply_scaler(valid, fit_scaler(valid), "account_id")
    labels = prior_labels(spark, data_dir)
    if schemes is None:
        schemes = sorted(r["scheme"] for r in collect_bounded(labels.select("scheme").distinct(), 1000))
    wide = labels.filter(F.col("scheme").isin(schemes)).groupBy("account_id").pivot("scheme", schemes).agg(
        F.first("segment"))
    return scaled.join(wide, "account_id", "inner"), schemes


def silhouette_samples(spark: SparkSession, data_dir: str, scheme: str = "k2") -> DataFrame:
    """Exact silhouette (a, b, s) of every labelled account under one scheme."""
    df, cols = _scaled_labelled(spark, data_dir, [scheme])
    out = silhouette.silhouette_samples(df, "account_id", SPEND_FEATURES, cols)
    return out.select(F.col("id").alias("account_id"), "segment", "a", "b", "s")


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exact silhouette of each stored scheme, all schemes in one tiled pass."""
    df, cols = _scaled_labelled(spark, data_dir, None)
    scores = silhouette.silhouette_score(silhouette.silhouette_samples(df, "account_id", SPEND_FEATURES, cols))
    return scores.select(F.col("label_col").alias("scheme"), "k", "n_scored", "silhouette")


def silhouette_score_sampled(spark: SparkSession, data_dir: str, m: int = 10_000) -> DataFrame:
    """Mean silhouette per scheme estimated from at most m anchors scored against all accounts."""
    df, cols = _scaled_labelled(spark, data_dir, None)
    n = df.select(*[F.count(F.col(c)).alias(c) for c in cols]).collect()[0]
    samples = silhouette.sampled_silhouette_samples(df, "account_id", SPEND_FEATURES, cols, m)
    scores = silhouette.silhouette_score(samples)
    sizes = spark.createDataFrame([(c, int(n[c])) for c in cols], "scheme string, n bigint")
    return scores.select(F.col("label_col").alias("scheme"), "n_scored", "silhouette").join(
        sizes, "scheme").select("scheme", "n", "n_scored", "silhouette")


def silhouette_profile(spark: SparkSession, data_dir: str, scheme: str = "k2") -> DataFrame:
    """Silhouettes ranked within each segment with segment size and overall mean."""
    df, cols = _scaled_labelled(spark, data_dir, [scheme])
    prof = silhouette.silhouette_profile(silhouette.silhouette_samples(df, "account_id", SPEND_FEATURES, cols))
    return prof.select(F.col("id").alias("account_id"), "segment", "s", "position", "segment_size", "overall_mean")


def top_candidates(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The n schemes with the highest mean silhouette, summarised per segment."""
    df, cols = _scaled_labelled(spark, data_dir, None)
    samples = silhouette.silhouette_samples(df, "account_id", SPEND_FEATURES, cols)
    scores = silhouette.silhouette_score(samples).collect()
    ranked = sorted(scores, key=lambda r: (-(r["silhouette"] if r["silhouette"] is not None else -2.0), r["k"]))
    keep = spark.createDataFrame([(r["label_col"], i + 1, r["silhouette"]) for i, r in enumerate(ranked[:n])],
                                 "label_col string, candidate_rank int, scheme_silhouette double")
    per = silhouette.cluster_summary(samples)
    return per.join(F.broadcast(keep), "label_col").select(
        F.col("label_col").alias("scheme"), "segment", "candidate_rank", "scheme_silhouette", "size",
        "mean_s", "min_s", "max_s")


def alignment(left: DataFrame, right: DataFrame) -> DataFrame:
    """How many accounts two tables have in common, and how many only one of them has (one row)."""
    both = left.select("account_id").distinct().withColumn("l", F.lit(1)).join(
        right.select("account_id").distinct().withColumn("r", F.lit(1)), "account_id", "full")
    report = both.agg(F.count("l").alias("n_left"), F.count("r").alias("n_right"),
                      F.count_if(F.col("l").isNotNull() & F.col("r").isNotNull()).alias("n_matched"),
                      F.count_if(F.col("r").isNull()).alias("n_left_only"),
                      F.count_if(F.col("l").isNull()).alias("n_right_only"))
    return report.withColumn("aligned", (F.col("n_left_only") == 0) & (F.col("n_right_only") == 0))


def require_aligned(left: DataFrame, right: DataFrame) -> None:
    """Stop unless two stage tables hold the same accounts."""
    found = alignment(left, right).collect()[0]
    if not found["aligned"]:
        raise ValueError(f"stage tables do not line up: {found['n_left_only']} accounts only in the first, {found['n_right_only']} only in the second")


def read_aligned(spark: SparkSession, data_dir: str, scheme: str = "k2", fail: bool = False) -> DataFrame:
    """Whether the snapshot's accounts and a scheme's labelled accounts line up.

    With ``fail`` the job raises when any account is an orphan on either side.
    """
    left, right = accounts(spark, data_dir), prior_labels(spark, data_dir, scheme)
    if fail:
        require_aligned(left, right)
    return alignment(left, right)


def feature_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-order-independent SHA-256 identity of the valid feature input."""
    return fingerprint(valid_accounts(accounts(spark, data_dir)), "account_id", SPEND_FEATURES)


# Reference SQL (DuckDB) stating what some of the jobs above return.
_VALID = ("valid AS (SELECT DISTINCT * FROM wholesale_accounts WHERE "
          + " AND ".join(f"{c} >= 0" for c in SPEND_FEATURES) + ")")

CLUSTER_SIZES_SQL = f"""
WITH {_VALID},
rows AS (SELECT v.*, p.segment FROM valid v JOIN prior_segments p USING (account_id) WHERE p.scheme = 'k2')
SELECT segment, count(*) AS n,
       round_even(CAST(100 * count(*) AS DECIMAL(38, 10)) / (SELECT count(*) FROM rows), 1) AS pct
FROM rows GROUP BY segment
"""

LABEL_CONTINGENCY_SQL = f"""
WITH {_VALID},
both_ AS (SELECT a.segment AS segment_a, b.segment AS segment_b
          FROM valid v JOIN prior_segments a ON a.account_id = v.account_id AND a.scheme = 'k2'
          JOIN prior_segments b ON b.account_id = v.account_id AND b.scheme = 'k3'),
cells AS (SELECT segment_a, segment_b, count(*) AS n FROM both_ GROUP BY ALL)
SELECT segment_a, segment_b, n, 100.0 * n / sum(n) OVER (PARTITION BY segment_a) AS row_pct,
       100.0 * n / sum(n) OVER (PARTITION BY segment_b) AS col_pct FROM cells
"""

BOOTSTRAP_WEIGHTS_SQL = f"""
WITH {_VALID},
draws AS (SELECT r AS replicate, account_id,
                 ('0x' || substr(md5(r::VARCHAR || ':' || account_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
          FROM valid, range(1, 51) t(r)),
cdf AS (SELECT w, sum(exp(-1.0) / factorial(w::INTEGER)) OVER (ORDER BY w) AS c FROM range(0, 17) t(w))
SELECT replicate::INTEGER AS replicate, account_id,
       (SELECT count(*) FROM cdf WHERE cdf.c <= draws.u)::INTEGER AS weight,
       (SELECT count(*) FROM cdf WHERE cdf.c <= draws.u) = 0 AS out_of_bag
FROM draws
"""

READ_ALIGNED_SQL = """
WITH l AS (SELECT DISTINCT account_id FROM wholesale_accounts),
r AS (SELECT DISTINCT account_id FROM prior_segments WHERE scheme = 'k2')
SELECT (SELECT count(*) FROM l) AS n_left, (SELECT count(*) FROM r) AS n_right,
       (SELECT count(*) FROM l JOIN r USING (account_id)) AS n_matched,
       (SELECT count(*) FROM l ANTI JOIN r USING (account_id)) AS n_left_only,
       (SELECT count(*) FROM r ANTI JOIN l USING (account_id)) AS n_right_only,
       (SELECT count(*) FROM l ANTI JOIN r USING (account_id)) = 0
         AND (SELECT count(*) FROM r ANTI JOIN l USING (account_id)) = 0 AS aligned
"""
