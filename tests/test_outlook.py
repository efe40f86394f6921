"""The risk that customers stop buying, against a direct solution.  All accounts and invoices are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from spendlens.plans import outlook

LINES = "line_id long, invoice_id long, account_id long, amount_cents long, invoiced_at timestamp"


def fitted(x: np.ndarray, lapsed: np.ndarray) -> np.ndarray:
    """Newton's method for mean log loss plus 0.005 times the squared weights; the last weight is the intercept."""
    x, w = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    ridge = np.diag([0.01] * (x.shape[1] - 1) + [0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(x) + ridge, x.T @ (p - lapsed) / len(x) + ridge @ w)
    return w


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lapse_risk_minimizes_the_loss(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    lines = pd.read_parquet(f"{folder}/invoice_lines.parquet").drop_duplicates("line_id").query("amount_cents > 0")
    lines["invoiced_at"] = pd.to_datetime(lines["invoiced_at"], utc=True)

    def habits(start, end):
        end = pd.Timestamp(end, tz="UTC")
        a = lines[(lines.invoiced_at >= pd.Timestamp(start, tz="UTC")) & (lines.invoiced_at < end)].groupby("account_id").agg(t=("invoiced_at", "max"), n=("invoice_id", "nunique"), s=("amount_cents", "sum"))
        return a.index, np.c_[np.log1p((end - a.t) / pd.Timedelta(days=1)), np.log(a.n), np.log1p(a.s / 100)]

    (known, x), (active, y) = habits("2025-01-01", "2025-10-01"), habits("2025-04-01", "2026-01-01")
    later = habits("2025-10-01", "2026-01-01")[0]
    mean, deviation = x.mean(axis=0), x.std(axis=0)
    w = fitted((x - mean) / deviation, ~known.isin(later))
    want = dict(zip(active, 1 / (1 + np.exp(-np.c_[(y - mean) / deviation, np.ones(len(y))] @ w)), strict=True))
    got = {r["account_id"]: r["lapse_probability"] for r in outlook.lapse_risk(spark, folder).collect()}
    assert got == pytest.approx(want, abs=1e-5)


def test_lapse_risk_is_unknown_if_nobody_stopped(spark, tmp_path):
    rows = [(i, i, i % 2, 500, dt.datetime(2025, month, 5)) for i, month in enumerate((6, 6, 11, 11))]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    assert sorted(map(tuple, outlook.lapse_risk(spark, str(tmp_path)).collect())) == [(0, None), (1, None)]
