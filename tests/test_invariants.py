"""Invariants checked against brute-force NumPy on small inputs built here,
including repeated vectors, singleton clusters and unlabelled rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.operators import agreement, pca, silhouette, ward
from spendlens.operators.fingerprint import fingerprint
from spendlens.operators.kmeans import FitSpec, fit_kmeans, label_rows, points_frame


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(out)


def blobs(seed=3, n=90, d=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [6, 6, 0], [0, 7, 7]], dtype=float)[:, :d]
    lab = rng.integers(0, 3, n)
    x = centres[lab] + rng.normal(size=(n, d))
    x[5] = x[6]
    return x, lab


@pytest.mark.parametrize("tile_rows", [7, 4096])
def test_silhouette_matches_brute_force(spark, tile_rows):
    x, lab = blobs()
    lab2 = lab.copy()
    lab2[0] = 3
    rows = [(i, *map(float, x[i]), int(lab[i]), int(lab2[i]), None if i % 9 == 0 else int(lab[i]))
            for i in range(len(x))]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, g1 int, g2 int, g3 int")
    got = silhouette.silhouette_samples(df, "id", ["a", "b", "c"], ["g1", "g2", "g3"], tile_rows=tile_rows)
    got = {(r["label_col"], r["id"]): r["s"] for r in got.collect()}
    for col, labels, keep in [("g1", lab, np.ones(len(x), bool)), ("g2", lab2, np.ones(len(x), bool)),
                              ("g3", lab, np.arange(len(x)) % 9 != 0)]:
        ids = np.nonzero(keep)[0]
        want = brute_silhouette(x[keep], labels[keep])
        assert np.allclose([got[(col, int(i))] for i in ids], want, atol=1e-9)
        assert all((col, int(i)) not in got for i in np.nonzero(~keep)[0])


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getPath(): files.apply(i).length() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle")}


@pytest.mark.parametrize("tile_rows", [400, 50])
def test_exact_silhouettes_do_not_copy_rows_for_every_block(spark, tile_rows):
    x, lab = blobs(4, 4000)
    df = spark.createDataFrame([(i, *map(float, x[i]), int(lab[i])) for i in range(len(x))], "id long, a double, b double, c double, g int")
    before = shuffle_files(spark)
    assert silhouette.silhouette_samples(df, "id", ["a", "b", "c"], ["g"], tile_rows=tile_rows).count() == 4000
    assert sum(size for path, size in shuffle_files(spark).items() if path not in before) < 2_500_000


def test_disk_for_ranked_silhouettes_grows_with_the_rows(spark):
    """Twice the rows in twice the blocks take twice the disk, not four times."""
    taken = []
    for n in (7_000, 14_000):
        df = spark.range(n).selectExpr("id", "cast(hash(id, 1) as double) / 2147483648 a", "cast(hash(id, 2) as double) / 2147483648 b", "cast(id % 3 as int) g")
        before = shuffle_files(spark)
        assert silhouette.silhouette_profile(silhouette.silhouette_samples(df, "id", ["a", "b"], ["g"], tile_rows=100)).count() == n
        taken.append(sum(size for path, size in shuffle_files(spark).items() if path not in before))
    assert taken[1] < 2.5 * taken[0]


def test_reading_silhouettes_again_compares_nothing_again(spark):
    df = spark.createDataFrame([(0, 0.0, 0), (1, 1.0, 0), (2, 10.0, 1), (3, 11.0, 1)], "id long, x double, g int")
    assert "Arrow" not in silhouette.silhouette_samples(df, "id", ["x"], ["g"])._jdf.queryExecution().toString()


def test_silhouettes_score_every_row_of_a_repeated_key(spark):
    df = spark.createDataFrame([(0, 0.0, 0), (0, 0.0, 0), (1, 1.0, 0), (2, 10.0, 1), (3, 11.0, 1)], "id long, x double, g int")
    rows = silhouette.silhouette_samples(df, "id", ["x"], ["g"]).where("id = 0").collect()
    assert [(r["a"], r["b"]) for r in rows] == [(0.5, 10.5)] * 2


def test_sampled_silhouette_exact_when_all_anchors(spark):
    x, lab = blobs(5, 60)
    df = spark.createDataFrame([(i, *map(float, x[i]), int(lab[i])) for i in range(len(x))],
                               "id long, a double, b double, c double, g int")
    exact = silhouette.silhouette_score(silhouette.silhouette_samples(df, "id", ["a", "b", "c"], ["g"])).collect()[0]
    sampled = silhouette.silhouette_score(
        silhouette.sampled_silhouette_samples(df, "id", ["a", "b", "c"], ["g"], m=1000)).collect()[0]
    assert sampled["silhouette"] == pytest.approx(exact["silhouette"], abs=1e-12)
    part = silhouette.silhouette_score(
        silhouette.sampled_silhouette_samples(df, "id", ["a", "b", "c"], ["g"], m=20)).collect()[0]
    assert part["n_scored"] == 20


def test_silhouette_profile_positions(spark):
    x, lab = blobs(8, 40)
    df = spark.createDataFrame([(i, *map(float, x[i]), int(lab[i])) for i in range(len(x))],
                               "id long, a double, b double, c double, g int")
    prof = silhouette.silhouette_profile(silhouette.silhouette_samples(df, "id", ["a", "b", "c"], ["g"])).collect()
    for g in set(lab):
        rows = sorted([r for r in prof if r["segment"] == g], key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(rows[i]["s"] >= rows[i + 1]["s"] for i in range(len(rows) - 1))
        assert all(r["segment_size"] == len(rows) for r in rows)


def test_kmeans_fixed_point_and_repartition(spark):
    x, _ = blobs(11, 120)
    df = spark.createDataFrame([(i, *map(float, x[i])) for i in range(len(x))], "id long, a double, b double, c double")
    pts = points_frame(df, "id", ["a", "b", "c"]).cache()
    model = fit_kmeans(pts, [FitSpec(3, 42, 0, 5)], 3)["k3_s42_r0"]
    lab = np.array([r["m"] for r in label_rows(df, "id", ["a", "b", "c"], {"m": model.centroids})
                    .orderBy("id").collect()])
    means = np.array([x[lab == c].mean(axis=0) for c in range(3)])
    assert np.allclose(means, model.centroids, atol=1e-9)
    d2 = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d2[np.arange(len(x)), lab] <= d2.min(axis=1) + 1e-9)
    sizes = np.bincount(lab)
    assert list(sizes) == sorted(sizes, reverse=True)
    again = fit_kmeans(points_frame(df.repartition(5), "id", ["a", "b", "c"]).cache(),
                       [FitSpec(3, 42, 0, 5)], 3)["k3_s42_r0"]
    assert again.inertia == pytest.approx(model.inertia, rel=1e-9)


def test_ari_symmetric_and_renumbering(spark):
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 3, 80), rng.integers(0, 4, 80)
    df = spark.createDataFrame([(i, int(a[i]), int(b[i]), int((b[i] + 2) % 4)) for i in range(80)],
                               "id long, a int, b int, c int")
    ab = agreement.adjusted_rand(df, "a", "b").collect()[0]["ari"]
    ba = agreement.adjusted_rand(df, "b", "a").collect()[0]["ari"]
    ac = agreement.adjusted_rand(df, "a", "c").collect()[0]["ari"]
    assert ab == pytest.approx(ba) and ab == pytest.approx(ac)


def test_bootstrap_out_of_bag_share(spark):
    keys = spark.range(4000).withColumnRenamed("id", "account_id")
    w = agreement.bootstrap_weights(keys, "account_id", 5)
    share = w.agg(F.avg(F.col("out_of_bag").cast("double"))).collect()[0][0]
    assert share == pytest.approx(np.exp(-1), abs=0.02)
    assert w.agg(F.avg("weight")).collect()[0][0] == pytest.approx(1.0, abs=0.05)


def test_pca_matches_numpy(spark):
    x, _ = blobs(4, 70)
    df = spark.createDataFrame([(i, [float(v) for v in x[i]]) for i in range(len(x))], "id long, v array<double>")
    model = pca.fit_pca(df, F.col("v"), 3)
    vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(sorted(vals, reverse=True), model.eigenvalues, atol=1e-9)
    lead = vecs[:, -1] * np.sign(vecs[np.argmax(np.abs(vecs[:, -1])), -1])
    assert np.allclose(model.components[0], lead, atol=1e-8)


def test_ward_cuts_nest_and_heights_rise():
    x, _ = blobs(9, 30)
    tree = ward.WardTree(x, np.ones(len(x)), ward.ward_merge(x, np.ones(len(x))), True)
    assert np.all(np.diff(tree.merges[:, 2]) >= -1e-12)
    coarse, fine = tree.cut(2), tree.cut(4)
    for c in set(fine):
        assert len(set(coarse[fine == c])) == 1


def test_fingerprint_ignores_order_and_repeats(spark):
    rows = [(i, i * 7 % 13, i * i % 5) for i in range(50)]
    a = spark.createDataFrame(rows, "id long, u long, v long")
    b = spark.createDataFrame(list(reversed(rows)), "id long, u long, v long").repartition(3)
    fa = fingerprint(a, "id", ["u", "v"]).collect()[0]
    fb = fingerprint(b, "id", ["u", "v"]).collect()[0]
    assert fa == fb and len(fa["fingerprint"]) == 64
    changed = spark.createDataFrame([(0, 1, 1)] + rows[1:], "id long, u long, v long")
    assert fingerprint(changed, "id", ["u", "v"]).collect()[0]["fingerprint"] != fa["fingerprint"]
