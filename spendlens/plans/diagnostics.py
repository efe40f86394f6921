"""Jobs over the account snapshot: loading, validation, quality and
distribution diagnostics.  Each job takes (spark, data_dir) plus parameters
and returns a DataFrame; ``data_dir`` holds one Parquet table per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.functions.exprs import bounded_broadcast
from spendlens.operators import explore, quality
from spendlens.operators.features import apply_scaler, fit_scaler, scaled_columns
from spendlens.sources.accounts import (
    accounts, check_feature_order, context_labels, distinct_accounts, load_accounts as _load, labelled_accounts,
    table_path, valid_accounts)
from spendlens.storage import scratch_path

LOOKUP_ROWS = 10_000


def load_accounts(spark: SparkSession, data_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """The snapshot read with its declared schema, one row per account, values unchanged."""
    return _load(spark, data_dir, snapshot_path)


def validate_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every missing or negative spend value, one row per account and column.

    The accounts listed are quarantined: the rest is written as ``accepted``,
    the list as ``quarantine``.  A file without the feature columns in their
    fixed order is refused.
    """
    check_feature_order(spark.read.parquet(table_path(data_dir, "wholesale_accounts")))
    out_dir = out_dir or scratch_path(spark, "validate_accounts")
    rows = accounts(spark, data_dir)
    quality.spend_violations(rows).write.parquet(f"{out_dir}/quarantine")
    violations = spark.read.parquet(f"{out_dir}/quarantine")
    quality.enforce_valid(distinct_accounts(rows), violations, "quarantine").write.parquet(f"{out_dir}/accepted")
    return violations


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing and distinct counts per column, and duplicated rows, of the raw snapshot."""
    return quality.profile_table(accounts(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and sketch-estimated distinct counts per column, in bounded memory."""
    return quality.approx_distinct_profile(accounts(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, negative, zero, constant and duplicate counts with pass flags."""
    return quality.quality_report(accounts(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per stored channel and region code."""
    return quality.value_counts(accounts(spark, data_dir))


def _valid(spark, data_dir):
    return valid_accounts(accounts(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each feature raw, after ln(1+x) and after standardizing."""
    df = _valid(spark, data_dir)
    scaler = fit_scaler(df)
    stages = {"raw": explore.raw_stage(), "log": explore.log_stage(), "scaled": scaled_columns(scaler)}
    return explore.describe(df, stages)


def histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of each feature before and after ln(1+x)."""
    df = _valid(spark, data_dir)
    return explore.histogram(df, {"raw": explore.raw_stage(), "log": explore.log_stage()}, bins)


def density_curve(spark: SparkSession, data_dir: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density of each feature on a grid, before and after ln(1+x)."""
    df = _valid(spark, data_dir)
    return explore.density(df, {"raw": explore.raw_stage(), "log": explore.log_stage()}, grid)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers per feature on raw and scaled values."""
    df = _valid(spark, data_dir)
    scaler = fit_scaler(df)
    return explore.box_stats(df, {"raw": explore.raw_stage(), "scaled": scaled_columns(scaler)})


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of raw features."""
    return explore.correlation(_valid(spark, data_dir))


def strong_correlations(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Distinct feature pairs whose |r| reaches the threshold."""
    return explore.strong_pairs(explore.correlation(_valid(spark, data_dir)), threshold=threshold)


def with_channel_label(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    """Add ``channel_label`` decoded from context codes; NULL or unknown codes become 'Unknown'."""
    codes = bounded_broadcast(context_labels(spark, data_dir, "channel"), LOOKUP_ROWS)
    joined = df.join(codes, df.channel == codes.code, "left")
    return joined.withColumn("channel_label", F.coalesce(F.col("label"), F.lit("Unknown"))).drop("code", "label")


def pair_density(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """2-D bin counts per channel and feature pair, behind a pair plot."""
    df = with_channel_label(spark, data_dir, _valid(spark, data_dir))
    return explore.pair_density(df, bins=bins)


def skewness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected skewness per feature, graded and ranked, raw and after ln(1+x)."""
    df = _valid(spark, data_dir)
    return explore.skewness(df, {"raw": explore.raw_stage(), "log": explore.log_stage()})


def iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """IQR fences per feature and how many accounts fall outside them."""
    return explore.iqr_summary(_valid(spark, data_dir), k=k)


def flag_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Outlying-feature count and flag per valid account."""
    return explore.flag_outliers(_valid(spark, data_dir), k=k)


def outliers_by_segment(spark: SparkSession, data_dir: str, scheme: str = "k2") -> DataFrame:
    """Share of labelled accounts with any outlying feature, per segment.

    Fences come from all valid accounts, labelled or not.
    """
    fences = explore.iqr_fences(_valid(spark, data_dir))
    rows = labelled_accounts(spark, data_dir, scheme)
    flagged = rows.select("segment", (explore.outlier_count(fences) > 0).alias("o"))
    return (flagged.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("o").alias("n_outliers"))
            .withColumn("pct", F.lit(100.0) * F.col("n_outliers") / F.col("n")))


def vif_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor per raw feature with level and the highest feature."""
    return explore.vif(_valid(spark, data_dir))


def skew_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness before and after ln(1+x), and whether it is still high."""
    return explore.skew_reduction(_valid(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles and fences per feature for very large tables."""
    return explore.approx_quartiles(_valid(spark, data_dir))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and scale of ln(1+x) per feature over valid accounts."""
    return fit_scaler(_valid(spark, data_dir)).to_frame(spark)


def feature_preparation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        on_invalid: str = "quarantine") -> DataFrame:
    """Validated, ln(1+x)-transformed and standardized features, one row per valid account.

    Invalid accounts stop the run (``on_invalid='raise'``) or are quarantined
    (left out, and listed under ``out_dir/quarantine`` when writing).  With
    ``out_dir`` the scaled table and the fitted scaler are written as Parquet.
    """
    raw = accounts(spark, data_dir)
    violations = quality.spend_violations(raw)
    if on_invalid == "raise":
        quality.enforce_valid(raw, violations, "raise")
    df = valid_accounts(raw)
    scaler = fit_scaler(df)
    out = apply_scaler(df, scaler, "account_id")
    out_dir = out_dir or scratch_path(spark, "feature_preparation")
    out.write.parquet(f"{out_dir}/scaled_features")
    scaler.to_frame(spark).write.parquet(f"{out_dir}/scaler")
    violations.write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/scaled_features")




def _valid_cte() -> str:
    checks = " AND ".join(f"{c} >= 0" for c in SPEND_FEATURES)
    return f"valid AS (SELECT DISTINCT * FROM wholesale_accounts WHERE {checks})"


# Reference SQL (DuckDB) stating what some of the jobs above return, over the
# tables registered as views under their names.
VALUE_COUNTS_SQL = """
WITH acc AS (SELECT DISTINCT * FROM wholesale_accounts)
SELECT 'channel' AS context, channel AS code, count(*) AS n FROM acc GROUP BY channel
UNION ALL
SELECT 'region' AS context, region AS code, count(*) AS n FROM acc GROUP BY region
"""

VALIDATE_ACCOUNTS_SQL = "WITH acc AS (SELECT DISTINCT * FROM wholesale_accounts) " + " UNION ALL ".join(
    f"SELECT account_id, '{c}' AS column_name, CASE WHEN {c} IS NULL THEN 'missing' ELSE 'negative' END AS rule, "
    f"{c} AS value FROM acc WHERE {c} IS NULL OR {c} < 0" for c in SPEND_FEATURES)

SCALER_FIT_SQL = f"WITH {_valid_cte()} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, count(*) AS n, avg(ln(1 + {c})) AS mean, "
    f"CASE WHEN stddev_pop(ln(1 + {c})) = 0 THEN 1.0 ELSE stddev_pop(ln(1 + {c})) END AS scale FROM valid"
    for i, c in enumerate(SPEND_FEATURES))

CORRELATION_MATRIX_SQL = f"WITH {_valid_cte()} " + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN "
    + ("1.0" if a == b else f"corr({a}, {b})") + " END AS r FROM valid"
    for a in SPEND_FEATURES for b in SPEND_FEATURES)

IQR_OUTLIERS_SQL = f"WITH {_valid_cte()}, q AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in SPEND_FEATURES
) + " FROM valid) " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, q1_{c} AS q1, q3_{c} AS q3, q3_{c} - q1_{c} AS iqr, "
    f"q1_{c} - 1.5 * (q3_{c} - q1_{c}) AS lower, q3_{c} + 1.5 * (q3_{c} - q1_{c}) AS upper, "
    f"count(*) FILTER (WHERE {c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) OR {c} > q3_{c} + 1.5 * (q3_{c} - q1_{c})) "
    f"AS n_outliers, 100.0 * count(*) FILTER (WHERE {c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) "
    f"OR {c} > q3_{c} + 1.5 * (q3_{c} - q1_{c})) / count(*) AS pct FROM valid, q GROUP BY ALL"
    for c in SPEND_FEATURES)

FEATURE_PREPARATION_SQL = f"WITH {_valid_cte()}, s AS (SELECT " + ", ".join(
    f"avg(ln(1 + {c})) AS m_{c}, CASE WHEN stddev_pop(ln(1 + {c})) = 0 THEN 1.0 "
    f"ELSE stddev_pop(ln(1 + {c})) END AS s_{c}" for c in SPEND_FEATURES
) + " FROM valid) SELECT account_id, " + ", ".join(
    f"(ln(1 + {c}) - m_{c}) / s_{c} AS {c}" for c in SPEND_FEATURES) + " FROM valid, s"

DESCRIBE_RAW_LOG_SQL = f"WITH {_valid_cte()} " + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, '{c}' AS feature, count(*) AS n, avg({x}) AS mean, stddev_samp({x}) AS std, "
    f"min({x})::DOUBLE AS min, quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
    f"quantile_cont({x}, 0.75) AS q75, max({x})::DOUBLE AS max FROM valid"
    for stage, fmt in (("raw", "{c}"), ("log", "ln(1 + {c})")) for c in SPEND_FEATURES
    for x in [fmt.format(c=c)])

HISTOGRAM_SQL = f"WITH {_valid_cte()}, " + ", ".join(
    f"b_{stage}_{c} AS (SELECT min({x}) AS lo, max({x}) AS hi FROM valid)"
    for stage, fmt in (("raw", "{c}"), ("log", "ln(1 + {c})")) for c in SPEND_FEATURES
    for x in [fmt.format(c=c)]) + " " + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, '{c}' AS feature, g.bin::INTEGER AS bin, "
    f"CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * (hi - lo) / {{bins}} END AS lower, "
    f"CASE WHEN hi = lo THEN hi ELSE lo + g.bin * (hi - lo) / {{bins}} END AS upper, "
    f"(SELECT count(*) FROM valid WHERE CASE WHEN hi = lo THEN 1 ELSE "
    f"least(floor(({x} - lo) / ((hi - lo) / {{bins}}))::BIGINT + 1, {{bins}}) END = g.bin) AS n "
    f"FROM b_{stage}_{c}, range(1, {{bins}} + 1) g(bin) WHERE hi > lo OR g.bin = 1"
    for stage, fmt in (("raw", "{c}"), ("log", "ln(1 + {c})")) for c in SPEND_FEATURES
    for x in [fmt.format(c=c)]).replace("{bins}", "30")
