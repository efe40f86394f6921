"""Distribution diagnostics: summaries, histograms, densities, box plots,
correlation, skewness, IQR outliers and variance inflation.

A *stage* maps feature names to column expressions (raw values, ln(1+x),
scaled values), so one aggregation pass covers every stage and feature.
Results are long tables: one row per stage and feature (and bin or point).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens import SPEND_FEATURES
from spendlens.functions.exprs import adjusted_skewness
from spendlens.functions.quantiles import Item, exact_quantiles

Stages = Mapping[str, Mapping[str, Column]]

QUARTILES = (0.25, 0.5, 0.75)


def raw_stage(features: Sequence[str] = SPEND_FEATURES) -> dict[str, Column]:
    return {f: F.col(f).cast("double") for f in features}


def log_stage(features: Sequence[str] = SPEND_FEATURES) -> dict[str, Column]:
    return {f: F.log1p(F.col(f).cast("double")) for f in features}


def _items(stages: Stages) -> list[tuple[str, str, Column]]:
    return [(s, f, c) for s, cols in stages.items() for f, c in cols.items()]


def describe(df: DataFrame, stages: Stages) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles (linear interpolation) and max."""
    items = _items(stages)
    qs = quartiles(df, items)
    aggs = []
    for i, (_, _, c) in enumerate(items):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"), F.stddev_samp(c).alias(f"std{i}"),
                 F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(f).alias("feature"), F.col(f"n{i}").cast("long").alias("n"),
                 F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
                 F.col(f"min{i}").cast("double").alias("min"), F.lit(q[0]).cast("double").alias("q25"),
                 F.lit(q[1]).cast("double").alias("q50"), F.lit(q[2]).cast("double").alias("q75"),
                 F.col(f"max{i}").cast("double").alias("max"))
        for i, ((s, f, _), q) in enumerate(zip(items, qs))])
    return wide.select(F.inline(rows))


def _min_max(df: DataFrame, items) -> list[tuple[float | None, float | None, int]]:
    aggs = []
    for i, (_, _, c) in enumerate(items):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.count(c).alias(f"n{i}")]
    row = df.agg(*aggs).collect()[0]
    return [(row[f"lo{i}"], row[f"hi{i}"], row[f"n{i}"]) for i in range(len(items))]


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin 1..bins of x over [lo, hi]; the maximum goes to the last bin."""
    if hi == lo:
        return F.lit(1)
    width = (hi - lo) / bins
    return F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))


def histogram(df: DataFrame, stages: Stages, bins: int = 30) -> DataFrame:
    """Bin edges and counts per stage and feature, empty bins included.

    A constant feature gives one bin whose edges both equal its value.
    """
    items = _items(stages)
    bounds = _min_max(df, items)
    binned = df.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(f).alias("feature"),
                 bin_index(c, float(lo), float(hi), bins).alias("bin"))
        for (s, f, c), (lo, hi, _) in zip(items, bounds) if lo is not None])))
    counts = binned.groupBy("stage", "feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid_rows = []
    for (s, f, _), (lo, hi, _) in zip(items, bounds):
        if lo is None:
            continue
        lo, hi = float(lo), float(hi)
        if hi == lo:
            grid_rows.append((s, f, 1, lo, hi))
            continue
        width = (hi - lo) / bins
        grid_rows += [(s, f, b, lo + (b - 1) * width, lo + b * width) for b in range(1, bins + 1)]
    grid = df.sparkSession.createDataFrame(
        grid_rows, "stage string, feature string, bin int, lower double, upper double")
    return (F.broadcast(grid).join(counts, ["stage", "feature", "bin"], "left")
            .select("stage", "feature", "bin", "lower", "upper",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def _kde_partials(grids: np.ndarray, hs: np.ndarray, ncols: int):
    def run(batches):
        acc = np.zeros_like(grids)
        for batch in batches:
            for j in range(ncols):
                if not hs[j] > 0:
                    continue
                v = batch.column(j).to_numpy(zero_copy_only=False).astype(float)
                v = v[~np.isnan(v)]
                for start in range(0, v.size, 4096):
                    u = (grids[j][:, None] - v[None, start:start + 4096]) / hs[j]
                    acc[j] += np.exp(-0.5 * u * u).sum(axis=1)
        g = grids.shape[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(ncols), g).astype(np.int32)),
             pa.array(np.tile(np.arange(1, g + 1), ncols).astype(np.int32)),
             pa.array(acc.ravel())], names=["j", "point", "s"])
    return run


def density(df: DataFrame, stages: Stages, grid: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid per stage and feature.

    Bandwidth h = s * n^(-1/5) with s the sample deviation.  Each task sums
    the kernel over its rows for every grid point (numpy on Arrow batches);
    one grouped sum combines the partial sums.  A constant feature gets NULL.
    """
    items = _items(stages)
    aggs = []
    for i, (_, _, c) in enumerate(items):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.count(c).alias(f"n{i}"),
                 F.stddev_samp(c).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    m = len(items)
    grids = np.zeros((m, grid))
    hs = np.zeros(m)
    ns = np.zeros(m)
    for i in range(m):
        lo, hi, n, s = row[f"lo{i}"], row[f"hi{i}"], row[f"n{i}"], row[f"s{i}"]
        if lo is None:
            continue
        lo, hi = float(lo), float(hi)
        grids[i] = lo + np.arange(grid) * ((hi - lo) / (grid - 1)) if grid > 1 else lo
        ns[i] = n
        hs[i] = float(s) * n ** (-0.2) if (s is not None and hi > lo) else 0.0
    values = df.select(*[c.alias(f"c{i}") for i, (_, _, c) in enumerate(items)])
    schema = T.StructType([T.StructField("j", T.IntegerType()), T.StructField("point", T.IntegerType()),
                           T.StructField("s", T.DoubleType())])
    partial = values.mapInArrow(_kde_partials(grids, hs, m), schema)
    sums = partial.groupBy("j", "point").agg(F.sum("s").alias("s"))
    meta = df.sparkSession.createDataFrame(
        [(i, s, f, float(hs[i]), float(ns[i]), [float(x) for x in grids[i]]) for i, (s, f, _) in enumerate(items)],
        "j int, stage string, feature string, h double, n double, xs array<double>")
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (sums.join(F.broadcast(meta), "j")
            .select("stage", "feature", "point", F.col("xs")[F.col("point") - 1].alias("x"),
                    F.when(F.col("h") > 0, F.col("s") / norm).alias("density")))


def quartiles(df: DataFrame, items) -> list[list[float | None]]:
    """Exact interpolated quartiles of each (stage, feature, column) item, by distributed selection."""
    got = exact_quantiles(df, [Item(i, c) for i, (_, _, c) in enumerate(items)], QUARTILES)
    return [got[i] for i in range(len(items))]


def box_stats(df: DataFrame, stages: Stages, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and counts beyond them."""
    items = _items(stages)
    qs = quartiles(df, items)
    aggs = []
    for i, ((_, _, c), q) in enumerate(zip(items, qs)):
        q1, q3 = q[0], q[2]
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        aggs += [F.min(F.when(c >= F.lit(lo), c)).alias(f"wl{i}"), F.max(F.when(c <= F.lit(hi), c)).alias(f"wh{i}"),
                 F.count_if(c < F.lit(lo)).alias(f"nl{i}"), F.count_if(c > F.lit(hi)).alias(f"nh{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(f).alias("feature"), F.lit(q[0]).alias("q1"),
                 F.lit(q[1]).alias("median"), F.lit(q[2]).alias("q3"),
                 F.col(f"wl{i}").cast("double").alias("whisker_low"),
                 F.col(f"wh{i}").cast("double").alias("whisker_high"),
                 F.col(f"nl{i}").cast("long").alias("n_low"), F.col(f"nh{i}").cast("long").alias("n_high"))
        for i, ((s, f, _), q) in enumerate(zip(items, qs))])
    return wide.select(F.inline(rows))


def iqr_fences(df: DataFrame, features: Sequence[str] = SPEND_FEATURES, k: float = 1.5) -> dict[str, tuple]:
    """(q1, q3, lower, upper) per raw feature, from exact interpolated quartiles."""
    items = [("raw", f, F.col(f).cast("double")) for f in features]
    out = {}
    for (_, f, _), q in zip(items, quartiles(df, items)):
        q1, q3 = q[0], q[2]
        out[f] = (q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def iqr_summary(df: DataFrame, features: Sequence[str] = SPEND_FEATURES, k: float = 1.5) -> DataFrame:
    """Per feature: quartiles, IQR, fences and the count and percent strictly outside."""
    fences = iqr_fences(df, features, k)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(features):
        _, _, lo, hi = fences[f]
        x = F.col(f).cast("double")
        aggs.append(F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"o{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(fences[f][0]).alias("q1"), F.lit(fences[f][1]).alias("q3"),
                 F.lit(fences[f][1] - fences[f][0]).alias("iqr"), F.lit(fences[f][2]).alias("lower"),
                 F.lit(fences[f][3]).alias("upper"), F.col(f"o{i}").cast("long").alias("n_outliers"),
                 (F.lit(100.0) * F.col(f"o{i}") / F.col("__n")).alias("pct"))
        for i, f in enumerate(features)])
    return wide.select(F.inline(rows))


def outlier_count(fences: Mapping[str, tuple]) -> Column:
    """Number of features of a row strictly outside their fences."""
    total = F.lit(0)
    for f, (_, _, lo, hi) in fences.items():
        x = F.col(f).cast("double")
        total = total + F.when((x < F.lit(lo)) | (x > F.lit(hi)), 1).otherwise(0)
    return total.cast("int")


def flag_outliers(df: DataFrame, id_col: str = "account_id", features: Sequence[str] = SPEND_FEATURES,
                  k: float = 1.5, fences: Mapping[str, tuple] | None = None) -> DataFrame:
    """One row per input row with its outlying-feature count; rows are never dropped or capped."""
    fences = fences or iqr_fences(df, features, k)
    n = outlier_count(fences)
    return df.select(F.col(id_col), n.alias("n_outlier_features"), (n > 0).alias("any_outlier"))


def approx_quartiles(df: DataFrame, features: Sequence[str] = SPEND_FEATURES, accuracy: int = 10_000,
                     k: float = 1.5) -> DataFrame:
    """Quartiles and fences from mergeable quantile sketches in one bounded-memory pass.

    Rank error is at most n / ``accuracy``.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(features):
        aggs.append(F.percentile_approx(F.col(f).cast("double"), list(QUARTILES), accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(features):
        q = F.col(f"q{i}")
        rows.append(F.struct(F.lit(f).alias("feature"), F.col("__n").alias("n"), q[0].alias("q1"),
                             q[1].alias("median"), q[2].alias("q3"),
                             (q[0] - F.lit(k) * (q[2] - q[0])).alias("lower"),
                             (q[2] + F.lit(k) * (q[2] - q[0])).alias("upper")))
    return wide.select(F.inline(F.array(*rows)))


def skewness(df: DataFrame, stages: Stages) -> DataFrame:
    """Bias-corrected skewness per stage and feature, with level and rank within the stage."""
    items = _items(stages)
    aggs = []
    for i, (_, _, c) in enumerate(items):
        aggs += [F.count(c).alias(f"n{i}"), adjusted_skewness(c).alias(f"g{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(f).alias("feature"), F.lit(j).alias("pos"),
                 F.col(f"n{i}").cast("long").alias("n"), F.col(f"g{i}").alias("skew"))
        for i, (s, f, _), j in zip(range(len(items)), items,
                                   [list(stages[s]).index(f) for s, f, _ in items])])
    long = wide.select(F.inline(rows))
    level = (F.when(F.abs("skew") > 1, "HIGH").when(F.abs("skew") > 0.5, "MODERATE")
             .when(F.col("skew").isNotNull(), "LOW"))
    from pyspark.sql.window import Window
    w = Window.partitionBy("stage").orderBy(F.desc_nulls_last("skew"), "pos")
    return long.select("stage", "feature", "n", "skew", level.alias("level"),
                       F.row_number().over(w).cast("int").alias("rank"))


def skew_reduction(df: DataFrame, features: Sequence[str] = SPEND_FEATURES) -> DataFrame:
    """Skew of x and of ln(1+x) per feature, signed change, drop in |skew|, still-high flag."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [adjusted_skewness(x).alias(f"r{i}"), adjusted_skewness(F.log1p(x)).alias(f"l{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"r{i}").alias("skew_raw"), F.col(f"l{i}").alias("skew_log"))
        for i, f in enumerate(features)])
    long = wide.select(F.inline(rows))
    return long.select("feature", "skew_raw", "skew_log",
                       (F.col("skew_raw") - F.col("skew_log")).alias("improvement"),
                       (F.abs("skew_raw") - F.abs("skew_log")).alias("abs_drop"),
                       (F.abs(F.bround("skew_log", 2)) > 1).alias("still_high"))


def exact_moments(df: DataFrame, features: Sequence[str]) -> tuple[int, list[int], list[list[int]]]:
    """n, sums and cross-product sums of integer features, exact in decimal(38,0)."""
    dec = [F.col(f).cast("decimal(38,0)") for f in features]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x).alias(f"s{i}") for i, x in enumerate(dec)]
    for i in range(len(features)):
        for j in range(i, len(features)):
            aggs.append(F.sum(dec[i] * dec[j]).alias(f"p{i}_{j}"))
    row = df.agg(*aggs).collect()[0]
    d = len(features)
    sums = [int(row[f"s{i}"] or 0) for i in range(d)]
    cross = [[0] * d for _ in range(d)]
    for i in range(d):
        for j in range(i, d):
            cross[i][j] = cross[j][i] = int(row[f"p{i}_{j}"] or 0)
    return int(row["n"]), sums, cross


def exact_covariance(n: int, sums: list[int], cross: list[list[int]]) -> list[list[Fraction]]:
    """n^2 times the population covariance, exact: n*S_ab - S_a*S_b."""
    d = len(sums)
    return [[Fraction(n * cross[i][j] - sums[i] * sums[j]) for j in range(d)] for i in range(d)]


def correlation(df: DataFrame, features: Sequence[str] = SPEND_FEATURES) -> DataFrame:
    """Pearson r for every ordered pair of integer features; NULL with a constant feature."""
    n, sums, cross = exact_moments(df, features)
    cov = exact_covariance(n, sums, cross)
    rows = []
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            den = cov[i][i] * cov[j][j]
            r = None if den <= 0 else (1.0 if i == j else float(cov[i][j]) / math.sqrt(float(den)))
            rows.append((a, b, r))
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, r double")


def strong_pairs(corr: DataFrame, features: Sequence[str] = SPEND_FEATURES, threshold: float = 0.6) -> DataFrame:
    """Unordered distinct pairs with |r| >= threshold, earlier feature first."""
    pos = {f: i for i, f in enumerate(features)}
    order = F.create_map(*[x for f, i in pos.items() for x in (F.lit(f), F.lit(i))])
    return corr.filter((order[F.col("feature_a")] < order[F.col("feature_b")])
                       & F.col("r").isNotNull() & (F.abs("r") >= F.lit(threshold)))


def vif(df: DataFrame, features: Sequence[str] = SPEND_FEATURES) -> DataFrame:
    """Variance inflation factor of each integer feature against all others.

    r2 is the least-squares R^2 (with intercept) of the feature on the others,
    solved from the exact covariance matrix, so perfect collinearity shows as
    r2 = 1 and an infinite VIF.  A constant feature gets NULL.
    """
    n, sums, cross = exact_moments(df, features)
    cov = exact_covariance(n, sums, cross)
    d = len(features)
    var = [cov[i][i] for i in range(d)]
    live = [i for i in range(d) if var[i] > 0]
    corr = np.eye(d)
    for i in live:
        for j in live:
            if i != j:
                corr[i, j] = float(cov[i][j]) / math.sqrt(float(var[i] * var[j]))
    rows = []
    for j in range(d):
        if var[j] <= 0:
            rows.append([features[j], None, None])
            continue
        others = [i for i in live if i != j]
        if not others:
            r2 = 0.0
        else:
            a = corr[np.ix_(others, others)]
            b = corr[others, j]
            beta, *_ = np.linalg.lstsq(a, b, rcond=1e-13)
            r2 = float(b @ beta)
        rest = 1.0 - r2
        rows.append([features[j], r2, math.inf if rest < 1e-12 else 1.0 / rest])
    vals = [r[2] for r in rows]
    best = max((v, -i) for i, v in enumerate(vals) if v is not None) if any(v is not None for v in vals) else None
    out = []
    for i, (f, r2, v) in enumerate(rows):
        level = None if v is None else ("HIGH" if v > 10 else "MODERATE" if v > 5 else "LOW")
        out.append((f, r2, v, level, best is not None and -best[1] == i))
    return df.sparkSession.createDataFrame(
        out, "feature string, r2 double, vif double, level string, is_highest boolean")


def pair_density(df: DataFrame, features: Sequence[str] = SPEND_FEATURES, by: str = "channel_label",
                 bins: int = 10) -> DataFrame:
    """2-D bin counts per group and ordered feature pair (x at or before y); 1-D on the diagonal."""
    items = [("raw", f, F.col(f).cast("double")) for f in features]
    bounds = _min_max(df, items)
    binned = df.select(F.col(by), *[
        (bin_index(c, float(lo), float(hi), bins) if lo is not None else F.lit(None).cast("int")).alias(f"b{i}")
        for i, ((_, _, c), (lo, hi, _)) in enumerate(zip(items, bounds))])
    pairs = [F.struct(F.lit(features[i]).alias("feature_x"), F.lit(features[j]).alias("feature_y"),
                      F.col(f"b{i}").alias("bin_x"), F.col(f"b{j}").alias("bin_y"))
             for i in range(len(features)) for j in range(i, len(features))]
    long = binned.select(F.col(by).alias("channel_label"), F.inline(F.array(*pairs)))
    return long.groupBy("channel_label", "feature_x", "feature_y", "bin_x", "bin_y").agg(
        F.count(F.lit(1)).alias("n"))
