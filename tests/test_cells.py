"""Summaries by cells, and what K-Means and Ward make of them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.operators import ward
from spendlens.operators.agreement import bootstrap_weights, with_weight_vector
from spendlens.operators.cells import summarise
from spendlens.operators.kmeans import FitSpec, _one_pass, fit_kmeans, label_rows
from spendlens.operators.silhouette import squared_silhouettes


def points(spark, x, parts=6):
    return spark.createDataFrame([(i, list(map(float, p))) for i, p in enumerate(x)], "id long, x array<double>").repartition(parts).cache()


def test_few_distinct_points_are_one_cell_each(spark):
    rng = np.random.default_rng(0)
    x = np.concatenate([np.zeros((3000, 2)), rng.integers(0, 12, (500, 2)) / 7])
    cells = summarise(points(spark, x), 2, 300)
    want, counts = np.unique(x, axis=0, return_counts=True)
    order = np.lexsort(cells.points.T[::-1])
    assert np.array_equal(cells.points[order], want) and cells.weights[order, 0].tolist() == counts.tolist()
    assert cells.spread == 0


def test_cells_keep_all_weight_and_replicates(spark):
    rng = np.random.default_rng(1)
    x, w = rng.standard_normal((5000, 3)), rng.poisson(1, (5000, 2))
    df = spark.createDataFrame([(i, a.tolist(), b.tolist()) for i, (a, b) in enumerate(zip(x, w, strict=True))], "id long, x array<double>, w array<int>")
    cells = summarise(df, 3, 100, 2)
    assert len(cells.points) == 100
    assert cells.weights.sum(axis=0).tolist() == [5000, *w.sum(axis=0).tolist()]
    assert np.allclose(cells.weights[:, 0] @ cells.points, x.sum(axis=0))


def test_a_small_distant_group_is_a_cluster(spark):
    """20 rows of 200,000 lie far away; a sample of a few thousand rows would miss them."""
    df = spark.range(200_000).selectExpr("id", "array(cast(hash(id, 1) as double) / 2147483648 + if(id % 2 = 0, 3, 0), cast(hash(id, 2) as double) / 2147483648) as x")
    df = df.selectExpr("id", "if(id % 10000 = 17, transform(x, v -> v + 400), x) as x").repartition(8).cache()
    model = fit_kmeans(df, [FitSpec(3, 42, 0, 5)], 2)["k3_s42_r0"]
    assert model.sizes[2] == 20 and model.converged
    assert model.sizes[0] + model.sizes[1] == 199_980 and min(model.sizes[:2]) > 90_000


def test_unfinished_fits_say_so(spark):
    x = np.random.default_rng(2).standard_normal((3000, 4))
    with pytest.warns(UserWarning, match="still move"):
        assert not fit_kmeans(points(spark, x), [FitSpec(8, 1, 0, 1)], 4, max_iter=1)["k8_s1_r0"].converged


def test_ward_beyond_its_leaves(spark):
    """Three groups of 600 rows stay apart, though 60 leaves hold them all."""
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.standard_normal((600, 2)) + c for c in ([0, 0], [30, 0], [0, 40])])
    df = points(spark, x)
    tree = ward.build_tree(df, 2, 60)
    assert not tree.exact and tree.sizes.sum() == 1800 and np.all(np.diff(tree.merges[:, 2]) >= -1e-9)
    labels = {r["id"]: r["ward_k3"] for r in ward.cut_labels(df, tree, 2, [3]).collect()}
    assert [len({labels[i] for i in range(a, a + 600)}) for a in (0, 600, 1200)] == [1, 1, 1]
    assert len(set(labels.values())) == 3


def test_ward_of_distinct_points_is_exact(spark):
    """More than 512 rows, some repeated: merges equal those of all rows, but for copies that join at height 0."""
    x = np.random.default_rng(4).standard_normal((600, 2))
    x = np.concatenate([x, x[:100]])
    tree = ward.build_tree(points(spark, x), 2, 1000)
    full = ward.ward_merge(x, np.ones(700))
    assert tree.exact and len(tree.sizes) == 600
    assert np.allclose(tree.merges[:, 2], full[100:, 2])


def test_pass_of_fits_to_all_rows_reads_no_resampling_weights(spark):
    x = np.array([[0.0], [1.0], [10.0], [12.0]])
    size, cost, sums = _one_pass(points(spark, x), {3: (2, 0, np.array([[0.0], [10.0]]))}, 1, 5)[3]
    assert size.tolist() == [2, 2] and cost.sum() == 5 and sums.tolist() == [[1], [22]]


def test_pass_adds_up_every_cluster_under_its_own_weights(spark):
    """Fits of several K and replicates, two centroids being equal, against sums over single rows."""
    rng = np.random.default_rng(5)
    x, w = rng.standard_normal((700, 3)), rng.poisson(1, (700, 2))
    df = spark.createDataFrame([(i, a.tolist(), b.tolist()) for i, (a, b) in enumerate(zip(x, w, strict=True))], "id long, x array<double>, w array<int>")
    models = {i: (k, rep, rng.standard_normal((k, 3))) for i, (k, rep) in enumerate([(1, 0), (2, 2), (4, 0), (4, 1), (4, 2), (4, 1)])}
    models[5][2][3] = models[5][2][1]
    for i, (size, cost, sums) in _one_pass(df, models, 3, 2).items():
        k, rep, centres = models[i]
        weight = w[:, rep - 1] if rep else np.ones(700)
        distance = ((x[:, None] - centres) ** 2).sum(axis=2)
        own = np.eye(k)[distance.argmin(axis=1)] * weight[:, None]
        assert size.tolist() == own.sum(axis=0).tolist() and np.allclose(sums, own.T @ x)
        assert cost.sum() == pytest.approx(weight @ distance.min(axis=1))


def test_weight_vectors_equal_the_listed_weights(spark):
    keys = spark.range(300).withColumn("x", F.col("id") * 2)
    listed = {(r["id"], r["replicate"]): r["weight"] for r in bootstrap_weights(keys, "id", 12).collect()}
    rows = with_weight_vector(keys, "id", 12).collect()
    assert {(r["id"], i): v for r in rows for i, v in enumerate(r["w"], 1)} == listed
    assert all(r["x"] == 2 * r["id"] for r in rows)


def test_labels_of_equal_distances_go_to_the_lower_cluster(spark):
    df = spark.createDataFrame([(1, 0.0, "a"), (2, 5.0, None)], "id long, v double, name string")
    got = label_rows(df, "id", ["v"], {"p": np.array([[1.0], [-1.0]]), "q": np.array([[0.0], [4.0], [6.0]])}, keep=["name"]).orderBy("id")
    assert [tuple(r) for r in got.collect()] == [(1, "a", 0, 0), (2, None, 0, 1)]


def test_silhouettes_of_many_segmentations_take_two_jobs_over_the_rows(spark):
    """One job adds up the clusters and one scores the rows, however many label columns there are."""
    df = spark.range(400).selectExpr("cast(id % 7 as double) x", *[f"cast(id % {k} as int) g{k}" for k in range(2, 11)]).cache()
    df.count()
    spark.sparkContext.setJobGroup("silhouettes", "")
    assert len(squared_silhouettes(df, ["x"], [f"g{k}" for k in range(2, 11)])) == 9
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("silhouettes")) < 9
