"""Model jobs: K-Means fits and sweeps, Ward cuts, stability by seeds and
bootstrap resamples, the choice of K, and the stored decision record.

All K-Means fits of one job go through one batched engine call, so the
sweep, the seed refits and the 50 bootstrap resamples per candidate K share
every pass over the prepared feature table.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.functions.exprs import collect_bounded
from spendlens.operators import agreement, silhouette, ward
from spendlens.operators.features import Scaler, apply_scaler, fit_scaler
from spendlens.operators.fingerprint import fingerprint
from spendlens.operators.kmeans import (
    FitSpec, FittedModel, centroid_frame, fit_kmeans, label_rows, pair_contingency, points_frame, predict_column)
from spendlens.operators.mixture import fit_mixture, membership
from spendlens.sources.accounts import accounts, prior_labels, valid_accounts
from spendlens.storage import materialize, scratch_path, shared_path, spread

SWEEP_KS = tuple(range(2, 11))
CANDIDATE_KS = (2, 3, 4)
STABILITY_SEEDS = (42, 7, 123, 2024, 99)


@dataclass(frozen=True)
class Settings:
    """Parameters of model selection; part of the stored decision's key."""

    seed: int = 42
    n_init: int = 20
    sweep_ks: tuple = SWEEP_KS
    candidate_ks: tuple = CANDIDATE_KS
    stability_seeds: tuple = STABILITY_SEEDS
    replicates: int = 50
    threshold: float = 0.75
    max_leaves: int = 512
    score: str = "squared_silhouette"

    def key(self) -> str:
        return hashlib.sha256(json.dumps(self.__dict__, sort_keys=True, default=list).encode()).hexdigest()


@dataclass
class Prepared:
    """Valid raw accounts, the fitted scaler and the persisted engine input."""

    valid: DataFrame
    scaler: Scaler
    scaled: DataFrame
    points: DataFrame
    replicates: int


def prepare(spark: SparkSession, data_dir: str, replicates: int = 0) -> Prepared:
    """Valid accounts, scaled, packed into (id, x[, w]) and materialized once for all passes."""
    valid = materialize(valid_accounts(accounts(spark, data_dir)))
    scaler = fit_scaler(valid)
    scaled = apply_scaler(valid, scaler, "account_id")
    points = points_frame(scaled, "account_id", SPEND_FEATURES)
    # With bootstrap replicates every pass carries thousands of models, so even
    # small tables are worth spreading over all cores.
    points = spread(points, "id", min_rows=1_000 if replicates else 5_000)
    if replicates:
        points = agreement.with_weight_vector(points, "id", replicates)
    return Prepared(valid, scaler, scaled, materialize(points), replicates)


def _labels_long(labels: DataFrame, fitted: dict[str, FittedModel]) -> DataFrame:
    cols = list(fitted)
    stack = F.inline(F.array(*[F.struct(F.lit(fitted[c].spec.k).alias("k"), F.col(c).cast("int").alias("cluster"))
                               for c in cols]))
    return labels.select("account_id", stack).select("k", "account_id", "cluster")


def kmeans_fit(spark: SparkSession, data_dir: str, ks: Sequence[int] = CANDIDATE_KS, seed: int = 42,
               n_init: int = 20, out_dir: str | None = None) -> DataFrame:
    """K-Means labels of every valid account for each K; the centroids are stored."""
    prep = prepare(spark, data_dir)
    fitted = fit_kmeans(prep.points, [FitSpec(k, seed, 0, n_init) for k in ks], len(SPEND_FEATURES))
    out_dir = out_dir or scratch_path(spark, "kmeans_fit")
    centroid_frame(spark, fitted, SPEND_FEATURES).write.parquet(f"{out_dir}/centroids")
    labels = label_rows(prep.scaled, "account_id", SPEND_FEATURES, {n: m.centroids for n, m in fitted.items()})
    return _labels_long(labels, fitted)


def kmeans_predict(spark: SparkSession, data_dir: str, scheme: str = "k3") -> DataFrame:
    """Nearest stored centroid (mean scaled vector per stored segment) for every valid account."""
    valid = valid_accounts(accounts(spark, data_dir))
    scaled = apply_scaler(valid, fit_scaler(valid), "account_id")
    labelled = scaled.join(prior_labels(spark, data_dir, scheme).select("account_id", "segment"), "account_id")
    rows = collect_bounded(labelled.groupBy("segment").agg(*[F.avg(c).alias(c) for c in SPEND_FEATURES])
            .orderBy("segment"))
    segments = [r["segment"] for r in rows]
    centres = np.array([[r[c] for c in SPEND_FEATURES] for r in rows])
    near = predict_column(SPEND_FEATURES, centres)
    seg_of = F.element_at(F.array(*[F.lit(int(s)) for s in segments]), near["cluster"] + 1)
    return scaled.select("account_id", seg_of.alias("cluster"), F.sqrt(near["d2"]).alias("distance"))


def mixture_segmentation(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 42,
                         out_dir: str | None = None) -> DataFrame:
    """Segments that may be elongated: a Gaussian mixture, with how certain each account's membership is.

    Starts from the best K-Means partition.  The weight, mean and covariance of
    each segment are written to ``out_dir``.
    """
    prep = prepare(spark, data_dir)
    start = next(iter(fit_kmeans(prep.points, [FitSpec(k, seed)], len(SPEND_FEATURES)).values()))
    mixture = fit_mixture(prep.points, start.centroids)
    mixture.to_frame(spark).write.parquet(f"{out_dir or scratch_path(spark, 'mixture_segmentation')}/components")
    return membership(prep.points, mixture).withColumnRenamed("id", "account_id")


def _sweep_from(prep: Prepared, fitted: dict[str, FittedModel], ks: Sequence[int], seed: int) -> DataFrame:
    spark = prep.valid.sparkSession
    names = {k: FitSpec(k, seed).name for k in ks}
    models = {f"km_k{k}": fitted[names[k]].centroids for k in ks}
    labels = materialize(label_rows(prep.scaled, "account_id", SPEND_FEATURES, models, keep=SPEND_FEATURES))
    scores = silhouette.squared_silhouettes(labels, SPEND_FEATURES, list(models))
    rows = [(k, fitted[names[k]].inertia, scores[f"km_k{k}"], fitted[names[k]].n_iter) for k in ks]
    return spark.createDataFrame(rows, "k int, inertia double, squared_silhouette double, n_iter int")


def kmeans_sweep(spark: SparkSession, data_dir: str, ks: Sequence[int] = SWEEP_KS, seed: int = 42,
                 n_init: int = 20) -> DataFrame:
    """Inertia (elbow) and mean silhouette (squared distances) of the best K-Means fit per K."""
    prep = prepare(spark, data_dir)
    fitted = fit_kmeans(prep.points, [FitSpec(k, seed, 0, n_init, exact=False) for k in ks], len(SPEND_FEATURES))
    return _sweep_from(prep, fitted, ks, seed)


def _ward(prep: Prepared, max_leaves: int):
    return ward.build_tree(prep.points, len(SPEND_FEATURES), max_leaves)


def ward_tree(spark: SparkSession, data_dir: str, max_leaves: int = 512, show: int = 30) -> DataFrame:
    """Ward merge table over at most ``max_leaves`` leaves, with the top dendrogram nodes flagged."""
    prep = prepare(spark, data_dir)
    tree = _ward(prep, max_leaves)
    return ward.tree_frame(spark, tree, show)


def _ward_sweep_from(prep: Prepared, ks: Sequence[int], max_leaves: int) -> DataFrame:
    spark = prep.valid.sparkSession
    tree = _ward(prep, max_leaves)
    cuts = ward.cut_labels(prep.points, tree, len(SPEND_FEATURES), ks)
    cols = [c for c in cuts.columns if c.startswith("ward_k")]
    rows = materialize(cuts.withColumnRenamed("id", "account_id").join(prep.scaled, "account_id"))
    scores, n = silhouette.squared_silhouettes(rows, SPEND_FEATURES, cols), rows.count()
    found = [(k, len(set(tree.cut(k))), n, scores[f"ward_k{k}"], tree.exact) for k in ks if f"ward_k{k}" in cols]
    return spark.createDataFrame(found, "k int, clusters int, n_scored bigint, squared_silhouette double, exact boolean")


def ward_sweep(spark: SparkSession, data_dir: str, ks: Sequence[int] = SWEEP_KS, max_leaves: int = 512) -> DataFrame:
    """Cut the Ward tree at each K, label every account, and give each cut's mean silhouette."""
    return _ward_sweep_from(prepare(spark, data_dir), ks, max_leaves)


def compare(km: DataFrame, wd: DataFrame) -> DataFrame:
    """K-Means and Ward silhouettes side by side per K, with the best Ward K."""
    best = wd.orderBy(F.desc("squared_silhouette"), "k").limit(1).collect()
    bk, bs = (best[0]["k"], best[0]["squared_silhouette"]) if best else (None, None)
    joined = km.select("k", F.col("squared_silhouette").alias("kmeans_squared_silhouette")).join(
        wd.select("k", F.col("squared_silhouette").alias("ward_squared_silhouette")), "k", "inner")
    return joined.select("k", "kmeans_squared_silhouette", "ward_squared_silhouette", F.lit(bk).cast("int").alias("best_ward_k"),
                         F.lit(bs).cast("double").alias("best_ward_squared_silhouette"))


def compare_sweeps(spark: SparkSession, data_dir: str, ks: Sequence[int] = SWEEP_KS) -> DataFrame:
    """Both algorithms' silhouettes per K and the best Ward K as a cross-check."""
    prep = prepare(spark, data_dir)
    fitted = fit_kmeans(prep.points, [FitSpec(k, 42, exact=False) for k in ks], len(SPEND_FEATURES))
    return compare(_sweep_from(prep, fitted, ks, 42), _ward_sweep_from(prep, ks, 512))


def stability_specs(s: Settings) -> list[FitSpec]:
    """Fits needed for stability: every seed per candidate K, and every bootstrap replicate."""
    specs = [FitSpec(k, seed, 0, s.n_init, exact=False) for k in s.candidate_ks for seed in s.stability_seeds]
    specs += [FitSpec(k, s.seed, r, s.n_init, exact=False) for k in s.candidate_ks for r in range(1, s.replicates + 1)]
    return specs


def stability_tables(prep: Prepared, fitted: dict[str, FittedModel], s: Settings):
    """(seed pairs, bootstrap runs) ARI tables from fitted models, via one contingency pass."""
    spark = prep.valid.sparkSession
    models, pairs, meta = {}, [], {}
    pid = 0
    for k in s.candidate_ks:
        seeds = list(s.stability_seeds)
        for seed in seeds:
            models[FitSpec(k, seed).name] = fitted[FitSpec(k, seed).name].centroids
        for i in range(len(seeds)):
            for j in range(i + 1, len(seeds)):
                pairs.append((pid, FitSpec(k, seeds[i]).name, FitSpec(k, seeds[j]).name, 0))
                meta[pid] = ("seed", k, seeds[i], seeds[j])
                pid += 1
        base = FitSpec(k, s.seed).name
        for r in range(1, s.replicates + 1):
            name = FitSpec(k, s.seed, r).name
            models[name] = fitted[name].centroids
            pairs.append((pid, base, name, r))
            meta[pid] = ("boot", k, r, None)
            pid += 1
    cells = pair_contingency(prep.points, models, pairs, len(SPEND_FEATURES), prep.replicates)
    ari = agreement.ari_from_cells(cells, "la", "lb", ["pair"]).collect()
    seed_rows, boot_rows = [], []
    for r in ari:
        kind, k, a, b = meta[r["pair"]]
        if kind == "seed":
            seed_rows.append((k, a, b, float(r["ari"])))
        elif r["n"] >= 2 * k:
            boot_rows.append((k, a, int(r["n"]), float(r["ari"])))
    seed_df = spark.createDataFrame(sorted(seed_rows), "k int, seed_a int, seed_b int, ari double")
    boot_df = spark.createDataFrame(sorted(boot_rows), "k int, bootstrap_run int, n_oob bigint, ari_vs_baseline double")
    return seed_df, boot_df


def stability_runs(spark: SparkSession, data_dir: str, settings: Settings = Settings()):
    """Seed-pair and bootstrap ARI tables from one batched fit of every refit."""
    prep = prepare(spark, data_dir, settings.replicates)
    fitted = fit_kmeans(prep.points, stability_specs(settings), len(SPEND_FEATURES), settings.replicates)
    return stability_tables(prep, fitted, settings)


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARI of each of the ten seed pairs per candidate K."""
    s = Settings()
    prep = prepare(spark, data_dir)
    specs = [FitSpec(k, seed, 0, s.n_init, exact=False) for k in s.candidate_ks for seed in s.stability_seeds]
    fitted = fit_kmeans(prep.points, specs, len(SPEND_FEATURES))
    return stability_tables(prep, fitted, Settings(replicates=0))[0]


def bootstrap_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag ARI of each bootstrap refit against the full-data fit, per candidate K."""
    s = Settings()
    prep = prepare(spark, data_dir, s.replicates)
    specs = [FitSpec(k, s.seed, r, s.n_init, exact=False) for k in s.candidate_ks for r in range(0, s.replicates + 1)]
    fitted = fit_kmeans(prep.points, specs, len(SPEND_FEATURES), s.replicates)
    return stability_tables(prep, fitted, Settings(stability_seeds=(s.seed,)))[1]


def summary_table(seed_df: DataFrame, boot_df: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Seed and bootstrap ARI statistics per candidate K in one table."""
    runs = seed_df.select("k", F.lit("Seed-variation").alias("validation"), "ari").unionByName(
        boot_df.select("k", F.lit("Bootstrap").alias("validation"), F.col("ari_vs_baseline").alias("ari")))
    return agreement.summarize_ari(runs, "ari", ["k", "validation"], threshold)


def stability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed and bootstrap ARI statistics for every candidate K."""
    seed_df, boot_df = stability_runs(spark, data_dir)
    return summary_table(seed_df, boot_df)


def verdict_table(summary: DataFrame, threshold: float = 0.75) -> DataFrame:
    """A K is stable only when both its seed and bootstrap mean ARIs reach the threshold."""
    v = summary.groupBy("k").agg(
        F.max(F.when(F.col("validation") == "Seed-variation", F.col("mean"))).alias("seed_mean_ari"),
        F.max(F.when(F.col("validation") == "Bootstrap", F.col("mean"))).alias("bootstrap_mean_ari"))
    seed_pass = F.coalesce(F.col("seed_mean_ari") >= threshold, F.lit(False))
    boot_pass = F.coalesce(F.col("bootstrap_mean_ari") >= threshold, F.lit(False))
    return v.select("k", "seed_mean_ari", "bootstrap_mean_ari", F.lit(float(threshold)).alias("threshold"),
                    seed_pass.alias("seed_pass"), boot_pass.alias("bootstrap_pass"),
                    (seed_pass & boot_pass).alias("stable"))


def stability_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable flag per candidate K from both mean ARIs."""
    return verdict_table(stability_summary(spark, data_dir))


DECISION_SCHEMA = (
    "selected_k int, squared_silhouette double, stable boolean, fallback boolean, reason string, "
    "stable_candidates array<int>, decision_rule string, hierarchical_best_k int, "
    "hierarchical_best_squared_silhouette double, "
    "candidate_stability array<struct<k:int,kmeans_squared_silhouette:double,seed_mean_ari:double,"
    "bootstrap_mean_ari:double,stable:boolean>>, feature_fingerprint string, settings_key string")

DECISION_RULE = ("highest K-Means silhouette among candidate K whose seed and bootstrap mean ARIs both reach "
                 "the threshold; ties go to the smaller K; with no stable candidate, highest silhouette among "
                 "candidates, flagged as a fallback")


def choose(sweep: DataFrame, verdict: DataFrame, ward_sweep_df: DataFrame | None,
           candidates: Sequence[int] = CANDIDATE_KS, fingerprint_hex: str | None = None,
           settings_key: str | None = None) -> DataFrame:
    """The decision record: selected K and why (one row).

    Raises when no candidate K was swept.
    """
    spark = sweep.sparkSession
    cand = (sweep.filter(F.col("k").isin(list(candidates))).select("k", "squared_silhouette")
            .join(verdict.select("k", "seed_mean_ari", "bootstrap_mean_ari", "stable"), "k", "left")
            .withColumn("stable", F.coalesce("stable", F.lit(False))))
    rows = cand.orderBy("k").collect()
    if not rows:
        raise ValueError("no candidate K was swept")
    stable = [r for r in rows if r["stable"]]
    pool = stable or rows
    best = sorted(pool, key=lambda r: (-(r["squared_silhouette"] if r["squared_silhouette"] is not None else -2.0), r["k"]))[0]
    fallback = not stable
    reason = (f"K={best['k']} has the highest silhouette among stable candidates" if not fallback else
              f"no candidate is stable; K={best['k']} has the highest silhouette among candidates")
    hk, hs = None, None
    if ward_sweep_df is not None:
        wbest = ward_sweep_df.orderBy(F.desc("squared_silhouette"), "k").limit(1).collect()
        if wbest:
            hk, hs = wbest[0]["k"], wbest[0]["squared_silhouette"]
    cands = [(r["k"], r["squared_silhouette"], r["seed_mean_ari"], r["bootstrap_mean_ari"], bool(r["stable"])) for r in rows]
    record = [(best["k"], best["squared_silhouette"], bool(best["stable"]), fallback, reason, [r["k"] for r in stable],
               DECISION_RULE, hk, hs, cands, fingerprint_hex, settings_key)]
    return spark.createDataFrame(record, DECISION_SCHEMA)


def grade_table(decision: DataFrame) -> DataFrame:
    """Each candidate graded Strong (stable and chosen), Moderate (stable) or Weak; Selected or Rejected."""
    rows = decision.select("selected_k", F.inline("candidate_stability"))
    chosen = F.col("k") == F.col("selected_k")
    grade = F.when(F.col("stable") & chosen, "Strong").when(F.col("stable"), "Moderate").otherwise("Weak")
    return rows.select("k", F.col("kmeans_squared_silhouette").alias("squared_silhouette"), "seed_mean_ari", "bootstrap_mean_ari",
                       "stable", grade.alias("grade"),
                       F.when(chosen, "Selected").otherwise("Rejected").alias("decision"))


@dataclass
class SelectionResult:
    prepared: Prepared
    fitted: dict
    sweep: DataFrame
    ward_sweep: DataFrame
    seed_runs: DataFrame
    boot_runs: DataFrame
    summary: DataFrame
    verdict: DataFrame
    decision: DataFrame


def run_selection(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> SelectionResult:
    """Sweep, Ward cross-check, stability and choice of K from one batched K-Means fit."""
    prep = prepare(spark, data_dir, settings.replicates)
    specs = [FitSpec(k, settings.seed, 0, settings.n_init, exact=k in settings.candidate_ks) for k in settings.sweep_ks]
    specs += [sp for sp in stability_specs(settings) if sp not in specs]
    fitted = fit_kmeans(prep.points, specs, len(SPEND_FEATURES), settings.replicates)
    sweep = _sweep_from(prep, fitted, settings.sweep_ks, settings.seed).cache()
    wsweep = _ward_sweep_from(prep, settings.sweep_ks, settings.max_leaves).cache()
    seed_df, boot_df = stability_tables(prep, fitted, settings)
    summary = summary_table(seed_df, boot_df, settings.threshold).cache()
    verdict = verdict_table(summary, settings.threshold)
    fp = fingerprint(prep.valid, "account_id", SPEND_FEATURES).collect()[0]["fingerprint"]
    decision = choose(sweep, verdict, wsweep, settings.candidate_ks, fp, settings.key())
    return SelectionResult(prep, fitted, sweep, wsweep, seed_df, boot_df, summary, verdict, decision)


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen K with its silhouette, stability and fallback flag."""
    return run_selection(spark, data_dir).decision


def selection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate K graded for the report."""
    return grade_table(run_selection(spark, data_dir).decision)


def model_selection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full model selection; writes the decision record as JSON under ``out_dir``."""
    res = run_selection(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "model_selection")
    res.decision.coalesce(1).write.json(f"{out_dir}/k_selection")
    res.summary.write.parquet(f"{out_dir}/stability_summary")
    res.sweep.write.parquet(f"{out_dir}/kmeans_sweep")
    res.ward_sweep.write.parquet(f"{out_dir}/ward_sweep")
    return res.decision


def cached_selection(spark: SparkSession, data_dir: str, store: str | None = None, force: bool = False,
                     settings: Settings = Settings()) -> DataFrame:
    """Reuse a stored decision whose data fingerprint and settings match; otherwise recompute and store it.

    The store is a folder of JSON decision records keyed by fingerprint and
    settings; a run stopped after the decision resumes without refitting.
    """
    store = store or shared_path(spark, "selection_cache")
    valid = valid_accounts(accounts(spark, data_dir))
    fp = fingerprint(valid, "account_id", SPEND_FEATURES).collect()[0]["fingerprint"]
    key = settings.key()
    if not force:
        try:
            stored = spark.read.schema(DECISION_SCHEMA).json(store)
            hit = stored.filter((F.col("feature_fingerprint") == fp) & (F.col("settings_key") == key)).limit(1)
            if hit.count():
                return hit
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    decision = run_selection(spark, data_dir, settings).decision
    decision.coalesce(1).write.mode("append").json(store)
    return spark.read.schema(DECISION_SCHEMA).json(store).filter(
        (F.col("feature_fingerprint") == fp) & (F.col("settings_key") == key)).limit(1)


def part_type_segments(spark: SparkSession, data_dir: str, ks: Sequence[int] = CANDIDATE_KS, seed: int = 42,
                       n_init: int = 20) -> DataFrame:
    """Segment customers by spend per part type (built from the order tables) for each K.

    Same preparation and engine as for accounts: ln(1+x), z-score, batched
    K-Means, silhouette; plus the ARI of each K's labels against the
    customers' market segment as an outside check.  One row per K.
    """
    from spendlens.plans.inputs import spend_by_part_type
    from spendlens.sources.orders import PART_TYPES
    feats = [t.lower() for t in PART_TYPES]
    table = spend_by_part_type(spark, data_dir)
    scaler = fit_scaler(table, feats)
    scaled = apply_scaler(table, scaler, "id", keep=["channel"])
    points = materialize(spread(points_frame(scaled, "id", feats), "id"))
    fitted = fit_kmeans(points, [FitSpec(k, seed, 0, n_init) for k in ks], len(feats))
    models_ = {f"k{k}": fitted[FitSpec(k, seed).name].centroids for k in ks}
    labels = materialize(label_rows(scaled, "id", feats, models_, keep=["channel", *feats]))
    scores = silhouette.squared_silhouettes(labels, feats, list(models_))
    rows = []
    for k in ks:
        ari = agreement.adjusted_rand(labels.fillna({"channel": "Unknown"}), f"k{k}", "channel").collect()[0]["ari"]
        m = fitted[FitSpec(k, seed).name]
        rows.append((k, m.inertia, scores.get(f"k{k}"), float(ari), [int(s) for s in m.sizes]))
    return spark.createDataFrame(rows, "k int, inertia double, squared_silhouette double, ari_vs_channel double, "
                                       "sizes array<bigint>")
