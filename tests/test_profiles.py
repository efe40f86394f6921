"""Hand-worked answers for segment profiles, quality counts and stability verdicts."""

from __future__ import annotations

import numpy as np
import pytest

from spendlens.operators import quality, silhouette
from spendlens.plans.models import verdict_table

CATEGORIES = [(1, "Fresh"), (2, "Milk")]
CODES = [(1, "Hospitality"), (2, "Retail")]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1, 0, 1, 10, 1), (2, 0, 1, 20, 3), (3, 0, 2, 60, 2), (4, 1, 2, 1, 4), (5, 1, None, 2, 5), (6, 1, 9, 2, 9)]
    return spark.createDataFrame(data, "account_id long, segment int, channel int, fresh long, milk long")


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame(CODES, "code int, label string")


def test_quality_report_and_profile_table(spark):
    df = spark.createDataFrame([(1, 5, 0, 7), (2, 5, 0, 7), (3, None, -1, 7)], "account_id long, a long, b long, c long")
    got = {(r["check_name"], r["column_name"]): (r["n"], r["ok"]) for r in quality.quality_report(df, ["a", "b"]).collect()}
    assert got[("missing", "a")] == (1, False) and got[("missing", "b")] == (0, True)
    assert got[("negative", "b")] == (1, False) and got[("zero", "b")] == (2, True)
    assert got[("constant", "c")] == (1, False) and got[("constant", "a")] == (0, True)
    assert got[("duplicate", None)] == (1, False) and got[("overall", None)] == (4, False)
    table = {r["column_name"]: r for r in quality.profile_table(df).collect()}
    assert (table["a"]["n_rows"], table["a"]["n_missing"], table["a"]["n_distinct"]) == (3, 1, 1)
    assert table["b"]["n_distinct"] == 2 and table["b"]["duplicate_rows"] == 1


def test_stability_needs_both_means(spark):
    summary = spark.createDataFrame(
        [(2, "Seed-variation", 0.9), (2, "Bootstrap", 0.75), (3, "Seed-variation", 0.9), (3, "Bootstrap", 0.74),
         (4, "Seed-variation", 1.0)], "k int, validation string, mean double")
    assert {r["k"]: r["stable"] for r in verdict_table(summary, 0.75).collect()} == {2: True, 3: False, 4: False}


def test_squared_silhouettes_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    x, label = rng.normal(size=(60, 2)), rng.integers(0, 3, 60)
    x[label == 1] += 4
    label[0] = 3
    d = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    want = []
    for i, own in enumerate(label):
        others = (label == own).sum() - 1
        a = d[i, label == own].sum() / max(others, 1)
        b = min(d[i, label == c].mean() for c in range(4) if c != own)
        want.append((b - a) / max(a, b) if others else 0.0)
    data = [(float(p), float(q), int(c), 0) for (p, q), c in zip(x, label)] + [(50.0, 50.0, None, 0)]
    df = spark.createDataFrame(data, "x double, y double, g int, one int")
    got = silhouette.squared_silhouettes(df, ["x", "y"], ["g", "one"])
    assert got == {"g": pytest.approx(np.mean(want), abs=1e-9), "one": None}


def test_profile_segments_writes_its_tables(spark, small_dir, tmp_path):
    from spendlens.plans.segments import profile_segments
    returned = profile_segments(spark, small_dir, out_dir=str(tmp_path / "out"))
    tables = {n: spark.read.parquet(str(tmp_path / "out" / n)) for n in ("sizes", "separation", "crosstabs", "secondary")}
    assert returned.count() == 6 * tables["sizes"].count() and tables["separation"].count() == 6
    assert {r["context"] for r in tables["crosstabs"].collect()} == {"channel", "region"}
    assert tables["secondary"].select("segment").distinct().count() == 3


def test_segmentation_run_writes_every_table(spark, small_dir, tmp_path):
    from spendlens.plans.models import Settings
    from spendlens.plans.run import segmentation_run
    settings = Settings(n_init=3, sweep_ks=(2, 3, 4), stability_seeds=(42, 7), replicates=4, max_leaves=64)
    manifest = segmentation_run(spark, small_dir, str(tmp_path / "run"), settings).collect()
    rows = {r["table"]: r["rows"] for r in manifest}
    assert rows["labeled_accounts"] == rows["scaled_features"] == rows["pca_scores"] > 0
    assert rows["kmeans_sweep"] == rows["ward_sweep"] == rows["selection_table"] == 3 and rows["k_selection"] == 1
