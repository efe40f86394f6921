"""Buying patterns and mixtures on hand-made rows.  All accounts and invoices are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from spendlens import SPEND_FEATURES
from spendlens.operators.mixture import Mixture, fit_mixture, membership
from spendlens.plans import buying, customers, models


@pytest.fixture
def shop(spark, tmp_path):
    """A data folder with two segments; account 1 buys in quarters 1 and 3 only."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    labels = ["Fresh", "Milk", "Grocery", "Frozen", "Detergents_Paper", "Delicassen"]
    write("spend_categories", [(i + 1, c, label) for i, (c, label) in enumerate(zip(SPEND_FEATURES, labels, strict=True))], "position int, column_name string, label string")
    write("prior_segments", [(a, "k2", s, dt.datetime(2024, 12, 1)) for a, s in ((1, 0), (2, 0), (3, 1), (9, 1))], "account_id long, scheme string, segment int, assigned_at timestamp")
    bought = [(1, 1, "Fresh", 100_00, 2), (1, 1, " fresh\t", 5_00, 2), (1, 1, "MILK", 100_00, 2), (1, 2, "Fresh", 90_00, 8), (2, 3, "Fresh", 120_00, 2), (2, 4, "Fresh", 110_00, 5), (3, 5, "Frozen", 9000_00, 2),
              (3, 6, "Frozen", 9000_00, 5), (3, 6, "Misc", 1_00, 5), (4, 7, "Frozen", 8000_00, 11), (4, 8, "Milk", -5_00, 12), (4, 8, "Milk", None, 12)]
    lines = [(i, invoice, a, category, cents, dt.datetime(2025, month, 3)) for i, (a, invoice, category, cents, month) in enumerate(bought)]
    write("invoice_lines", lines + lines[:4], "line_id long, invoice_id long, account_id long, category string, amount_cents long, invoiced_at timestamp")
    return str(tmp_path)


def test_trajectories_reach_over_a_gap(spark, shop):
    rows = {(r["account_id"], r["quarter"]): (r["segment"], r["previous_segment"]) for r in buying.segment_trajectories(spark, shop).collect()}
    assert rows == {(1, 1): (0, None), (1, 3): (0, 0), (2, 1): (0, None), (2, 2): (0, 0), (3, 1): (1, None), (3, 2): (1, 1)}


def test_baskets_give_all_pairs(spark, shop):
    rows = buying.category_cross_sell(spark, shop).collect()
    assert len(rows) == 15 * 3
    first = {(r["category_a"], r["category_b"]): tuple(r)[3:] for r in rows if r["segment"] == 0}
    assert first["Fresh", "Milk"] == (4, 4, 1, 1, 1.0) and first["Milk", "Frozen"] == (4, 1, 0, 0, None)


def test_order_activity_counts_copies_once(spark, shop):
    rows = {r["account_id"]: r for r in buying.account_order_activity(spark, shop).collect()}
    assert (rows[1]["n_invoices"], rows[1]["n_months"], rows[1]["total_cents"], rows[1]["spend_rank"]) == (2, 2, 295_00, 1)
    assert (rows[4]["segment"], rows[4]["total_cents"], rows[4]["spend_rank"]) == (None, 7995_00, 1)


def test_customers_are_distinct_rows(spark, data_root, tmp_path):
    import os
    folder = os.path.join(data_root, "sf0.01")
    found = customers.duplicate_customers(spark, folder, out_dir=str(tmp_path))
    table = spark.read.parquet(f"{folder}/wholesale_accounts.parquet")
    assert found.select("customer_id").distinct().count() == table.drop("account_id").distinct().count() == spark.read.parquet(f"{tmp_path}/customers").count()


def test_mixture_finds_crossing_segments(spark):
    """Two long, thin groups that cross: K-Means can't tell them apart, full covariances can."""
    rng = np.random.default_rng(0)
    a, b = rng.standard_normal((900, 2)) * [6, 0.3], rng.standard_normal((600, 2)) * [0.3, 6]
    points = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(np.concatenate([a, b]))], "id long, x array<double>").repartition(4).cache()
    mixture = fit_mixture(points, np.array([[3.0, -1.0], [-1.0, 3.0]]))
    rows = membership(points, mixture).collect()
    assert np.mean([r["segment"] == (r["id"] >= 900) for r in rows]) > 0.93
    assert all(abs(sum(r["probabilities"]) - 1) < 1e-12 for r in rows) and mixture.weights[0] == pytest.approx(0.6, abs=0.03)


def test_mixture_of_accounts_is_settled(spark, small_dir):
    """From the returned probabilities, two more rounds gain next to nothing, and the first beats K-Means."""
    prep = models.prepare(spark, small_dir)
    x = {r["id"]: r["x"] for r in prep.points.collect()}
    rows = models.mixture_segmentation(spark, small_dir).collect()
    assert len(rows) == len(x)
    points = np.array([x[r["account_id"]] for r in rows])

    def next_round(share):
        size = share.sum(axis=0)
        means = share.T @ points / size[:, None]
        spread = np.array([(share[:, c:c + 1] * (points - m)).T @ (points - m) / size[c] + 0.001 * np.eye(6) for c, m in enumerate(means)])
        share, log = Mixture(size / size.sum(), means, spread).memberships(points)
        return share, log.mean()

    share = np.array([r["probabilities"] for r in rows])
    assert share.sum(axis=0)[0] >= share.sum(axis=0)[1]
    after, first = next_round(share)
    assert next_round(after)[1] - first < 0.001
    labels = {r["account_id"]: r["cluster"] for r in models.kmeans_fit(spark, small_dir, ks=(2,)).collect()}
    assert first >= next_round(np.eye(2)[[labels[r["account_id"]] for r in rows]])[1]
