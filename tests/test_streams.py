"""The running table and the scoring stream."""

from __future__ import annotations

import os

import numpy as np
import pytest

from spendlens.plans import models, streams
from spendlens.streaming.keyed_table import read_keyed, upsert

SCHEMA = "id long, v long"


def test_upserts_touch_only_their_buckets(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert(spark.range(1000).selectExpr("id", "0L as v"), 0, path, "id", 8)
    first = len(read_keyed(spark, path, SCHEMA).inputFiles())
    want = dict.fromkeys(range(1000), 0)
    for batch in range(1, 21):
        rows = [(batch, batch), (1000 + batch, batch)]
        upsert(spark.createDataFrame(rows, SCHEMA), batch, path, "id", 8)
        want.update(rows)
    table = read_keyed(spark, path, SCHEMA)
    assert {r["id"]: r["v"] for r in table.collect()} == want and table.count() == len(want)
    assert len(table.inputFiles()) == first <= 8
    assert all(len(os.listdir(os.path.join(path, "rows", f))) <= 4 for f in os.listdir(os.path.join(path, "rows")) if not f.startswith("0-"))
    upsert(spark.createDataFrame([(5, -1)], SCHEMA), 20, path, "id", 8)  # a replayed batch
    assert {r["id"]: r["v"] for r in read_keyed(spark, path, SCHEMA).collect()} == want


def test_a_stopped_batch_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_keyed(spark, path, SCHEMA).count() == 0
    upsert(spark.createDataFrame([(1, 1)], SCHEMA), 0, path, "id")
    spark.createDataFrame([(1, 2)], SCHEMA).write.parquet(f"{path}/rows/1-unlisted/bucket=0")
    assert [tuple(r) for r in read_keyed(spark, path, SCHEMA).collect()] == [(1, 1)]


def test_scored_accounts_equal_the_batch_job(spark, small_dir, tmp_path):
    streamed = {r["account_id"]: (r["cluster"], r["distance"]) for r in streams.stream_segment_scoring(spark, small_dir, out_dir=str(tmp_path)).collect()}
    batch = {r["account_id"]: (r["cluster"], r["distance"]) for r in models.kmeans_predict(spark, small_dir).collect()}
    assert streamed.keys() == batch.keys()
    assert all(streamed[a][0] == c and streamed[a][1] == pytest.approx(d) for a, (c, d) in batch.items())
    assert len({c for c, _ in batch.values()}) == 3 and np.isfinite([d for _, d in batch.values()]).all()


def test_orphans_stop_a_run(spark, small_dir):
    from spendlens.plans.segments import read_aligned, require_aligned
    table = spark.createDataFrame([(1,), (2,), (2,)], "account_id long")
    require_aligned(table, table.limit(2).union(table))
    with pytest.raises(ValueError, match="1 accounts only in the first, 0"):
        require_aligned(table, table.where("account_id = 1"))
    with pytest.raises(ValueError, match="do not line up"):
        read_aligned(spark, small_dir, fail=True)
