"""Hard negatives against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest

from spendlens.llm.hard_negatives import Tree, hard_negatives


def brute(rows, every):
    usable = [(i, label, np.floor(256 * np.array(v, float)).astype(np.int64)) for i, label, v in rows if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    result = []
    for a, label, q in usable:
        if a % every:
            continue
        scored = sorted((-int(v @ q), i, other) for i, other, v in usable)
        positives = [(-s, i) for s, i, other in scored if other == label and i != a][:5]
        for score, positive in positives:
            near = [(-s, i) for s, i, other in scored if other != label and 30 * score <= -100 * s <= 90 * score][:10]
            result += [(a, positive, rank, i, score, s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(result)


@pytest.mark.parametrize("size", [1.0, 1e5])  # the second needs more digits than a double has
def test_negatives_match_full_comparison(spark, size):
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.integers(4)), (size * (rng.standard_normal(6).round(1) + 1)).tolist()) for i in range(600)]
    rows += [(1000 + i, i % 2, [size] * 6) for i in range(200)]  # ties
    rows += [(2000, None, [1.0] * 6), (2100, 1, None), (2200, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2300, 1, [float("nan")] * 6), (None, 1, [1.0] * 6), (2400, 1, [0.0] * 6), (2500, 9, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, tree string")
    got = hard_negatives(table, every=50, tree_rows=200, block_rows=8)
    assert sorted(map(tuple, got.collect())) == brute(rows, 50)
    assert hard_negatives(table.limit(0)).count() == 0


def test_search_skips_boxes(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.floor(1000 * rng.random((20_000, 2)))
    tree = Tree(np.arange(20_000), np.zeros(20_000, np.int64), vectors)
    opened = []
    tree.vectors = type("Counting", (), {"__getitem__": lambda _, rows: opened.append(len(rows)) or vectors[rows]})()
    (ids, scores), = tree.search(np.array([1.0, 1.0]), 0, True, np.array([0.0]), np.array([2000.0]), 5)
    total = vectors.sum(axis=1)
    assert ids.tolist() == np.lexsort([np.arange(20_000), -total])[:5].tolist() and scores[0] == total.max()
    assert sum(opened) < 2_000
