"""Constant features, checks of incoming files, written tables, and streams over any layout of the input."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendlens import SPEND_FEATURES
from spendlens.functions.exprs import collect_bounded
from spendlens.operators.features import apply_scaler, fit_scaler
from spendlens.operators.silhouette import _distances
from spendlens.plans import diagnostics, inputs, streams


def test_constant_features_scale_to_zero(spark):
    names = [f"c{i}" for i in range(40)]
    rows = [(i, *[float(7 * k + 3) for k in range(40)]) for i in range(300)]
    df = spark.createDataFrame(rows, ["account_id", *names]).repartition(7)
    scaler = fit_scaler(df, names)
    assert scaler.scales == (1.0,) * 40
    assert all(abs(r[c]) < 1e-9 for r in apply_scaler(df, scaler, "account_id").collect() for c in names)


def test_equal_vectors_have_distance_zero():
    rng = np.random.default_rng(0)
    for _ in range(300):
        x = np.repeat(rng.normal(0, 50, (1, 6)), 4, axis=0)
        assert not _distances(x, x).any()


def test_small_tables_are_never_cut(spark):
    assert len(collect_bounded(spark.range(50), 50)) == 50
    with pytest.raises(ValueError, match="at most 49"):
        collect_bounded(spark.range(50), 49)


def test_swapped_columns_are_refused_and_bad_accounts_quarantined(spark, small_dir, tmp_path):
    found = diagnostics.validate_accounts(spark, small_dir, out_dir=str(tmp_path / "out"))
    bad = {r["account_id"] for r in found.collect()}
    accepted = {r["account_id"] for r in spark.read.parquet(str(tmp_path / "out/accepted")).collect()}
    assert bad and accepted and not bad & accepted
    table = spark.read.parquet(f"{small_dir}/wholesale_accounts.parquet")
    swapped = [c for c in table.columns if c not in SPEND_FEATURES] + list(reversed(SPEND_FEATURES))
    table.select(swapped).write.parquet(str(tmp_path / "in/wholesale_accounts.parquet"))
    with pytest.raises(ValueError, match="out of order"):
        diagnostics.validate_accounts(spark, str(tmp_path / "in"))


@pytest.mark.parametrize("layout", ["folder", "newest first", "later files"])
def test_stream_counts_every_line_in_any_layout(spark, small_dir, tmp_path, layout):
    lines = pq.read_table(f"{small_dir}/invoice_lines.parquet").sort_by("received_at")
    data = tmp_path / "in"
    data.mkdir()
    shutil.copy(f"{small_dir}/spend_categories.parquet", data)
    size = -(-len(lines) // 4)

    def add(i: int, age: int) -> None:
        if layout == "folder":
            (data / "invoice_lines.parquet").mkdir(exist_ok=True)
        path = data / (f"invoice_lines.parquet/part-{i}.parquet" if layout == "folder" else f"invoice_lines-{i}.parquet")
        pq.write_table(lines.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + age, 1_700_000_000 + age))

    for i in range(2 if layout == "later files" else 4):
        add(i, -i)
    out = str(tmp_path / "out")
    streamed = streams.annual_spend_stream(spark, str(data), out_dir=out)
    if layout == "later files":
        add(2, 10)
        add(3, 20)
        streamed = streams.annual_spend_stream(spark, str(data), out_dir=out)
    batch = inputs.annual_spend(spark, small_dir)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*streamed.columns).collect()))
