"""The whole run: from the raw snapshot to labelled accounts and every result
table, plus the final labelled table and the report's fact table.

The run fits every K-Means model it needs (sweep, seed refits, bootstrap
refits) in one batched engine call over one materialized feature table, and
profiles the chosen segmentation with grouped aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.functions.exprs import bounded_broadcast
from spendlens.operators import explore, pca, profile, quality
from spendlens.operators.features import Scaler, apply_scaler, fit_scaler, scaled_columns
from spendlens.operators.kmeans import FitSpec, fit_kmeans, label_rows
from spendlens.plans import models, projection
from spendlens.plans.diagnostics import LOOKUP_ROWS
from spendlens.plans.segments import category_table, code_table, require_aligned
from spendlens.sources.accounts import accounts, labelled_accounts, read_table, valid_accounts
from spendlens.storage import materialize, scratch_path

FINAL_KS = (2, 3, 4)


def facts(section: str, df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Unpivot a result table into (section, item, metric, value, text) facts."""
    item = F.concat_ws("/", *[F.col(k).cast("string") for k in keys]) if keys else F.lit(section)
    structs = []
    for m in metrics:
        dtype = dict(df.dtypes)[m]
        numeric = dtype in ("double", "float", "int", "bigint", "smallint", "boolean") or dtype.startswith("decimal")
        value = F.col(m).cast("double") if numeric else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if numeric else F.col(m).cast("string")
        structs.append(F.struct(F.lit(m).alias("metric"), value.alias("value"), text.alias("text")))
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*structs)))


def labelled_table(prep: models.Prepared, fitted: dict, ks: Sequence[int] = FINAL_KS, seed: int = 42) -> DataFrame:
    """Valid raw accounts with one ``cluster_k{K}`` column per final model."""
    cents = {f"cluster_k{k}": fitted[FitSpec(k, seed).name].centroids for k in ks}
    scaled = {f"z_{c}": x for c, x in scaled_columns(prep.scaler).items()}
    others = [c for c in prep.valid.columns if c != "account_id"]
    return label_rows(prep.valid.withColumns(scaled), "account_id", list(scaled), cents, keep=others)


def final_segmentation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final K-Means models for K 2..4: labelled accounts, with the stability summary written beside them."""
    s = models.Settings()
    prep = models.prepare(spark, data_dir, s.replicates)
    specs = [FitSpec(k, s.seed, 0, s.n_init) for k in FINAL_KS]
    specs += [sp for sp in models.stability_specs(s) if sp not in specs]
    fitted = fit_kmeans(prep.points, specs, len(SPEND_FEATURES), s.replicates)
    table = labelled_table(prep, fitted)
    out_dir = out_dir or scratch_path(spark, "final_segmentation")
    table.write.parquet(f"{out_dir}/labeled_accounts")
    seed_df, boot_df = models.stability_tables(prep, fitted, s)
    models.summary_table(seed_df, boot_df, s.threshold).write.parquet(
        f"{out_dir}/stability_summary")
    return spark.read.parquet(f"{out_dir}/labeled_accounts")


def segment_overview(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 42) -> DataFrame:
    """Which spending segments do accounts fall into, and what does each one buy?

    Prepare features, fit K-Means for one K, label the raw accounts, and give
    each segment's size, share and rounded mean spend per category.
    """
    prep = models.prepare(spark, data_dir)
    fitted = fit_kmeans(prep.points, [FitSpec(k, seed)], len(SPEND_FEATURES))
    rows = labelled_table(prep, fitted, [k], seed).withColumnRenamed(f"cluster_k{k}", "segment")
    stats = profile.segment_stats(rows, medians=False)
    wide = stats.groupBy("segment", "n").pivot("feature", list(SPEND_FEATURES)).agg(F.first("mean"))
    sizes = profile.cluster_sizes(rows).select("segment", "pct")
    return wide.join(sizes, "segment").select("segment", "n", "pct", *SPEND_FEATURES)


def profile_facts(spark: SparkSession, data_dir: str, rows: DataFrame) -> list[DataFrame]:
    """Fact tables describing one segmentation (rows carry ``segment``)."""
    codes = code_table(spark, data_dir, "channel")
    stats = profile.segment_stats(rows)
    means = stats.select("segment", "feature", "position", "mean")
    named = profile.name_segments(rows, codes, category_table(spark, data_dir))
    rules = bounded_broadcast(read_table(spark, data_dir, "segment_rules"), LOOKUP_ROWS)
    return [
        facts("segments", profile.cluster_sizes(rows), ["segment"], ["n", "pct"]),
        facts("profiles", stats, ["segment", "feature"], ["mean", "median"]),
        facts("separation", profile.feature_separation(rows), ["feature"],
              ["f_statistic", "p_value", "eta_squared", "rank"]),
        facts("crosstab", profile.context_crosstab(rows, codes, "channel").unionByName(
            profile.context_crosstab(rows, code_table(spark, data_dir, "region"), "region")),
            ["context", "segment", "label"], ["n", "row_pct"]),
        facts("alignment", profile.context_alignment(rows, codes), ["segment"],
              ["majority_label", "majority_pct", "aligned"]),
        facts("names", named, ["segment"], ["name", "tier", "total", "top1", "top2", "majority_channel"]),
        facts("actions", profile.segment_actions(named, rules), ["segment"], ["rule_id", "action"]),
        facts("gaps", profile.spend_gap(means), ["feature"], ["high_segment", "low_segment", "gap", "gap_rank"]),
    ]


def data_facts(raw: DataFrame, valid: DataFrame, scaler: Scaler, pmodel: pca.PCAModel) -> list[DataFrame]:
    """Fact tables about the input: quality, skewness, collinearity, scaler and PCA."""
    spark = raw.sparkSession
    return [
        facts("quality", quality.quality_report(raw), ["check_name", "column_name"], ["n", "ok"]),
        facts("skewness", explore.skewness(valid, {"raw": explore.raw_stage(), "log": explore.log_stage()}),
              ["stage", "feature"], ["skew", "level", "rank"]),
        facts("vif", explore.vif(valid), ["feature"], ["vif", "level", "is_highest"]),
        facts("scaler", scaler.to_frame(spark), ["feature"], ["n", "mean", "scale"]),
        facts("pca", pca.loadings_frame(spark, pmodel, SPEND_FEATURES, 2), ["component", "feature"],
              ["loading", "variance_ratio", "cumulative", "top_feature"]),
    ]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_facts(spark: SparkSession, data_dir: str, scheme: str = "k2", out_dir: str | None = None) -> DataFrame:
    """The report's figures as one long (section, item, metric, value, text) table, exported as JSON."""
    rows = labelled_accounts(spark, data_dir, scheme)
    raw = accounts(spark, data_dir)
    valid = materialize(valid_accounts(raw))
    scaler = fit_scaler(valid)
    pmodel = pca.fit_pca(apply_scaler(valid, scaler, "account_id"), projection._vector(), len(SPEND_FEATURES))
    table = _union(data_facts(raw, valid, scaler, pmodel) + profile_facts(spark, data_dir, rows))
    out_dir = out_dir or scratch_path(spark, "report_facts")
    table.coalesce(1).write.json(f"{out_dir}/report_facts")
    return spark.read.schema(table.schema).json(f"{out_dir}/report_facts")


def segmentation_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     settings: models.Settings = models.Settings()) -> DataFrame:
    """Run everything and write every table; returns a manifest (table, path, rows).

    Invalid accounts are quarantined (listed, left out).  The run stops unless
    the prepared and the labelled accounts are the same.  The chosen K must
    lie in 2..10 and the labelled table must carry exactly K segments.
    """
    out_dir = out_dir or scratch_path(spark, "segmentation_run")
    written: list[tuple[str, str]] = []

    def save(name: str, df: DataFrame, fmt: str = "parquet") -> None:
        path = f"{out_dir}/{name}"
        (df.coalesce(1) if fmt == "json" else df).write.format(fmt).save(path)
        written.append((name, path))

    raw = accounts(spark, data_dir)
    save("quality_report", quality.quality_report(raw))
    save("quarantine", quality.spend_violations(raw))
    res = models.run_selection(spark, data_dir, settings)
    prep = res.prepared
    save("scaled_features", prep.scaled)
    save("scaler", prep.scaler.to_frame(spark))
    save("kmeans_sweep", res.sweep)
    save("ward_sweep", res.ward_sweep)
    save("stability_summary", res.summary)
    save("stability_verdict", res.verdict)
    save("k_selection", res.decision, "json")
    save("selection_table", models.grade_table(res.decision))
    k = int(res.decision.collect()[0]["selected_k"])
    if not 2 <= k <= 10:
        raise ValueError(f"selected K={k} is outside 2..10")
    ks = sorted(set(FINAL_KS) | {k})
    save("labeled_accounts", labelled_table(prep, res.fitted, ks, settings.seed))
    labelled = spark.read.parquet(f"{out_dir}/labeled_accounts")
    require_aligned(spark.read.parquet(f"{out_dir}/scaled_features"), labelled)
    rows = labelled.withColumnRenamed(f"cluster_k{k}", "segment")
    found = rows.agg(F.count_distinct("segment")).collect()[0][0]
    if found != k:
        raise ValueError(f"labelled table has {found} segments, expected K={k}")
    parts = profile_facts(spark, data_dir, rows)
    if k != 3 and "cluster_k3" in labelled.columns:
        other = labelled.withColumnRenamed("cluster_k3", "segment")
        parts.append(facts("secondary", profile.secondary_profile(other), ["segment", "feature"], ["n", "pct", "mean"]))
    pmodel = pca.fit_pca(prep.scaled, projection._vector(), len(SPEND_FEATURES))
    save("report_facts", _union(data_facts(raw, prep.valid, prep.scaler, pmodel) + parts), "json")
    pc1, pc2 = pca.project([F.col(c) for c in SPEND_FEATURES], pmodel, 2)
    scores = prep.scaled.select("account_id", pc1.alias("pc1"), pc2.alias("pc2")).join(
        labelled.select("account_id", F.col(f"cluster_k{k}").alias("segment"), "channel"), "account_id")
    save("pca_scores", scores)
    manifest = [(name, path, spark.read.format("json" if name in ("k_selection", "report_facts") else "parquet")
                 .load(path).count()) for name, path in written]
    return spark.createDataFrame(manifest, "table string, path string, rows bigint")
