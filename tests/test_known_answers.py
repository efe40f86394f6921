"""Small known-answer cases for each statistic whose obvious Spark call differs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.functions.exprs import bootstrap_uniform, poisson1_weight
from spendlens.operators import agreement, explore, silhouette, ward
from spendlens.operators.features import apply_scaler, fit_scaler
from spendlens.operators.kmeans import FitSpec, fit_kmeans, points_frame
from spendlens.plans.models import choose


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(i, float(v) if v is not None else None) for i, v in enumerate(values)],
                                 f"id long, {name} double")


def test_skewness_is_bias_corrected(spark):
    df = one_col(spark, [1, 1, 2])
    row = explore.skewness(df, {"raw": {"x": F.col("x")}}).collect()[0]
    assert row["skew"] == pytest.approx(1.732051, abs=1e-6)
    assert row["level"] == "HIGH"


def test_skewness_constant_and_tiny(spark):
    row = explore.skewness(one_col(spark, [5, 5, 5]), {"raw": {"x": F.col("x")}}).collect()[0]
    assert row["skew"] == 0.0
    row = explore.skewness(one_col(spark, [1, 2]), {"raw": {"x": F.col("x")}}).collect()[0]
    assert row["skew"] is None


def test_iqr_fences_and_outliers(spark):
    row = explore.iqr_summary(one_col(spark, [1, 2, 3, 4, 100]), ["x"]).collect()[0]
    assert (row["q1"], row["q3"], row["lower"], row["upper"]) == (2.0, 4.0, -1.0, 7.0)
    assert row["n_outliers"] == 1 and row["pct"] == pytest.approx(20.0)
    row = explore.iqr_summary(one_col(spark, [1, 2, 3, 4, 7]), ["x"]).collect()[0]
    assert row["n_outliers"] == 0


def test_histogram_last_bin_holds_maximum(spark):
    rows = explore.histogram(one_col(spark, [0, 1, 2, 3]), {"raw": {"x": F.col("x")}}, bins=3).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1, 1, 2]
    rows = explore.histogram(one_col(spark, [4, 4]), {"raw": {"x": F.col("x")}}, bins=3).collect()
    assert len(rows) == 1 and rows[0]["lower"] == rows[0]["upper"] == 4.0 and rows[0]["n"] == 2


def test_vif_infinite_under_collinearity(spark):
    rng = np.random.default_rng(1)
    a, b, d = rng.integers(0, 1000, 50), rng.integers(0, 1000, 50), rng.integers(0, 1000, 50)
    rows = [(i, int(a[i]), int(b[i]), int(a[i] + b[i]), int(d[i])) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, a long, b long, c long, d long")
    out = {r["feature"]: r for r in explore.vif(df, ["a", "b", "c", "d"]).collect()}
    assert all(math.isinf(out[f]["vif"]) for f in "abc")
    assert 1.0 <= out["d"]["vif"] < 2.0


def test_vif_constant_feature_is_null(spark):
    rows = [(i, i * 3 % 7, 5, (i * i) % 11) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, a long, k long, b long")
    out = {r["feature"]: r for r in explore.vif(df, ["a", "k", "b"]).collect()}
    assert out["k"]["vif"] is None and out["k"]["level"] is None
    assert out["a"]["vif"] >= 1.0


def test_standardize_population_scale(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "id long, a double, b double")
    out = apply_scaler(df, fit_scaler(df, ["a", "b"], log=False), "id", log=False).orderBy("id").collect()
    assert [r["a"] for r in out] == [-1.0, 1.0]
    assert [r["b"] for r in out] == [0.0, 0.0]


def test_kmeans_two_clusters(spark):
    df = one_col(spark, [0, 1, 10, 11])
    pts = points_frame(df, "id", ["x"]).cache()
    model = fit_kmeans(pts, [FitSpec(2, 42, 0, 5)], 1)["k2_s42_r0"]
    assert sorted(model.centroids[:, 0].tolist()) == [0.5, 10.5]
    assert model.inertia == pytest.approx(1.0)


def test_silhouette_euclidean(spark):
    df = spark.createDataFrame([(0, 0.0, 0), (1, 1.0, 0), (2, 10.0, 1), (3, 11.0, 1)], "id long, x double, g int")
    score = silhouette.silhouette_score(silhouette.silhouette_samples(df, "id", ["x"], ["g"])).collect()[0]
    assert score["silhouette"] == pytest.approx(0.899749, abs=1e-6)


def test_ward_heights():
    tree = ward.ward_merge(np.array([[0.0], [1.0], [10.0], [11.0]]), np.ones(4))
    assert tree[:, 2].tolist() == pytest.approx([1.0, 1.0, 14.142136], abs=1e-6)


@pytest.mark.parametrize("b, expected", [([1, 1, 0, 0], 1.0), ([0, 1, 0, 1], -0.5), ([0, 0, 1, 2], 0.571429)])
def test_adjusted_rand_cases(spark, b, expected):
    df = spark.createDataFrame([(i, a, bb) for i, (a, bb) in enumerate(zip([0, 0, 1, 1], b))], "id long, a int, b int")
    assert agreement.adjusted_rand(df, "a", "b").collect()[0]["ari"] == pytest.approx(expected, abs=1e-6)


def test_adjusted_rand_constant(spark):
    df = spark.createDataFrame([(i, 3, 7) for i in range(5)], "id long, a int, b int")
    assert agreement.adjusted_rand(df, "a", "b").collect()[0]["ari"] == 1.0


def test_bootstrap_hash_and_weight(spark):
    row = spark.range(1).select(
        F.conv(F.substr(F.md5(F.lit("7:42")), F.lit(1), F.lit(8)), 16, 10).cast("long").alias("h"),
        bootstrap_uniform(F.lit(7), F.lit(42)).alias("u"),
        poisson1_weight(bootstrap_uniform(F.lit(7), F.lit(42))).alias("w")).collect()[0]
    assert row["h"] == 2903997543
    assert row["u"] == pytest.approx(0.676, abs=1e-3)
    assert row["w"] == 1


def test_select_k_rules(spark):
    sweep = spark.createDataFrame([(2, 0.3), (3, 0.2), (4, 0.2)], "k int, squared_silhouette double")
    verdict = spark.createDataFrame([(2, 0.9, 0.5, False), (3, 0.9, 0.9, True), (4, 0.9, 0.9, True)],
                                    "k int, seed_mean_ari double, bootstrap_mean_ari double, stable boolean")
    row = choose(sweep, verdict, None).collect()[0]
    assert row["selected_k"] == 3 and not row["fallback"]
    none = verdict.withColumn("stable", F.lit(False))
    row = choose(sweep, none, None).collect()[0]
    assert row["selected_k"] == 2 and row["fallback"]
    with pytest.raises(ValueError):
        choose(sweep.filter("k > 10"), verdict, None)


def test_snapshot_round_trip_and_failfast(spark, tmp_path):
    from spendlens.sources.accounts import ACCOUNT_SCHEMA, read_accounts, write_snapshot
    rows = [(1, 1, 3, 10, 0, 5, 7, None, 2), (2, 2, None, 0, 4, 9, 1, 3, 8)]
    df = spark.createDataFrame(rows, ACCOUNT_SCHEMA)
    for fmt in ("csv", "parquet"):
        path = str(tmp_path / f"snap_{fmt}")
        write_snapshot(df, path, fmt)
        back = read_accounts(spark, path, fmt)
        assert back.columns == df.columns
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    bad = tmp_path / "bad.csv"
    bad.write_text(",".join(ACCOUNT_SCHEMA.names) + "\n1,1,3,ten,0,5,7,1,2\n")
    with pytest.raises(Exception):
        read_accounts(spark, str(bad), "csv").collect()
