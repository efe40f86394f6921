"""A table summarised by a bounded number of weighted cells.

The cell centres are chosen as in k-means|| (Bahmani et al. 2012): passes over
all rows draw many points at once, each row with a chance in proportion to its
weight, here its squared distance from the centres chosen so far.  A small group
far from all others is therefore found whatever the size of the table, and a
table with few distinct points gets one cell for each.  A last pass gives every
row to its nearest centre and adds up the cells.

The driver holds the cells only, never rows in proportion to the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 250_000  # distances held at once, small enough for the processor's cache


@dataclass
class Cells:
    """Mean point and weights of each cell; ``spread`` is the summed squared distance of rows from their cell's centre.

    ``weights`` has a column with the number of rows, then one for each replicate.
    """

    points: np.ndarray
    weights: np.ndarray
    centres: np.ndarray
    spread: float


def column_matrix(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """An array column as a matrix."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest centre and the squared distance, which is exactly 0 for equal points."""
    lifted = np.vstack([-2.0 * centres.T, (centres * centres).sum(axis=1)])
    rows = np.column_stack([x, np.ones(len(x))])
    step = max(1, BLOCK // len(centres))
    found = np.concatenate([(rows[s:s + step] @ lifted).argmin(axis=1) for s in range(0, len(x), step)]) if len(x) else np.zeros(0, int)
    return found, ((x - centres[found]) ** 2).sum(axis=1)


def _drawn(batches: Iterator[pa.RecordBatch], bc, d: int, count: int) -> Iterator[pa.RecordBatch]:
    """The task's ``count`` rows with the best draws; a row's draw is log(u) / weight (Efraimidis and Spirakis 2006)."""
    best_x, best_key = np.zeros((0, d)), np.zeros(0)
    for batch in batches:
        x = column_matrix(batch, "x", d)
        weight = nearest(x, bc.value)[1] if len(bc.value) else np.ones(len(x))
        u = (batch.column("draw").to_numpy() % 2**52 + 0.5) / 2**52
        live = weight > 0
        best_x = np.concatenate([best_x, x[live]])
        best_key = np.concatenate([best_key, np.log(u[live]) / weight[live]])
        if len(best_key) > count:
            keep = np.argpartition(-best_key, count - 1)[:count]
            best_x, best_key = best_x[keep], best_key[keep]
    yield pa.RecordBatch.from_arrays([pa.array(list(best_x), pa.list_(pa.float64())), pa.array(best_key)], ["x", "key"])


def _summed(batches: Iterator[pa.RecordBatch], bc, d: int, replicates: int) -> Iterator[pa.RecordBatch]:
    """Per cell of a task: number of rows, replicate weights, sums of the coordinates, and squared distances."""
    total = np.zeros((len(bc.value), 2 + replicates + d))
    for batch in batches:
        x = column_matrix(batch, "x", d)
        cell, distance = nearest(x, bc.value)
        parts = [np.ones((len(x), 1)), *([column_matrix(batch, "w", replicates)] if replicates else []), x, distance[:, None]]
        if len(x):
            order = np.argsort(cell, kind="stable")
            found, first = np.unique(cell[order], return_index=True)
            total[found] += np.add.reduceat(np.concatenate(parts, axis=1)[order], first)
    used = np.flatnonzero(total[:, 0])
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), *map(pa.array, total[used].T)], ["cell", *(f"v{i}" for i in range(total.shape[1]))])


def summarise(points: DataFrame, d: int, most: int, replicates: int = 0, rounds: int = 4, seed: int = 7) -> Cells:
    """Summarise ``points`` (``id``, ``x``[, ``w``]) by at most ``most`` cells, drawn in about ``rounds`` passes.

    With no more than ``most`` distinct points, each of them is a cell.
    """
    context = points.sparkSession.sparkContext
    centres, turn = np.zeros((0, d)), 0
    while len(centres) < most:
        count = min(-(-most // rounds), most - len(centres))
        bc = context.broadcast(centres)
        drawn = points.select("x", F.xxhash64("id", F.lit(seed), F.lit(turn)).alias("draw")).mapInArrow(partial(_drawn, bc=bc, d=d, count=count), "x array<double>, key double")
        new = drawn.orderBy(F.desc("key"), "x").limit(count).toArrow()
        bc.unpersist()
        if not new.num_rows:
            break
        centres, turn = np.concatenate([centres, np.unique(np.array(new.column("x").to_pylist()), axis=0)]), turn + 1
    if not len(centres):
        return Cells(centres, np.zeros((0, 1 + replicates)), centres, 0.0)
    bc = context.broadcast(centres)
    columns = [f"v{i}" for i in range(2 + replicates + d)]
    summed = points.mapInArrow(partial(_summed, bc=bc, d=d, replicates=replicates), "cell long, " + ", ".join(f"{c} double" for c in columns))
    table = summed.groupBy("cell").agg(*[F.sum(c).alias(c) for c in columns]).orderBy("cell").toArrow()
    bc.unpersist()
    values = np.stack([table.column(c).to_numpy() for c in columns], axis=1)
    weights = values[:, :1 + replicates]
    own = centres[table.column("cell").to_numpy()]
    # A cell without spread is its centre; dividing its sum could round it away from there.
    means = np.where(values[:, -1:] > 0, values[:, 1 + replicates:-1] / weights[:, :1], own)
    return Cells(means, weights, own, float(values[:, -1].sum()))
