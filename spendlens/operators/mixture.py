"""Gaussian mixtures with full covariances, fitted by expectation and maximization.

A round is one pass over the rows: each task computes its rows' membership
probabilities and adds up the weighted moments of every component, which is all
that the next parameters depend on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.cells import column_matrix, nearest


@dataclass
class Mixture:
    """Weight, mean and covariance of each component, largest weight first."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def log_densities(self, x: np.ndarray) -> np.ndarray:
        """Logarithm of weight times density, per row and component."""
        out = np.empty((len(x), len(self.weights)))
        for c, (weight, mean, covariance) in enumerate(zip(self.weights, self.means, self.covariances, strict=True)):
            root = np.linalg.cholesky(covariance)
            z = np.linalg.solve(root, (x - mean).T)
            with np.errstate(divide="ignore"):
                out[:, c] = np.log(weight) - np.log(np.diag(root)).sum() - 0.5 * ((z * z).sum(axis=0) + x.shape[1] * math.log(2 * math.pi))
        return out

    def memberships(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each component per row, and the log density of the rows."""
        log = self.log_densities(x)
        top = log.max(axis=1, keepdims=True)
        share = np.exp(log - top)
        total = share.sum(axis=1, keepdims=True)
        return share / total, (top + np.log(total))[:, 0]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, float(w), m.tolist(), c.tolist()) for i, (w, m, c) in enumerate(zip(self.weights, self.means, self.covariances, strict=True))]
        return spark.createDataFrame(rows, "segment int, weight double, mean array<double>, covariance array<array<double>>")


def _moments(batches: Iterator[pa.RecordBatch], bc, d: int) -> Iterator[pa.RecordBatch]:
    """Per component of a task: summed probability, x and x x', and the task's log density (with component 0)."""
    model = bc.value
    k = len(model.weights if isinstance(model, Mixture) else model)
    total = np.zeros((k, 2 + d + d * d))
    for batch in batches:
        x = column_matrix(batch, "x", d)
        if isinstance(model, Mixture):
            share, log = model.memberships(x)
        else:
            share, log = np.eye(k)[nearest(x, model)[0]], np.zeros(1)
        total[0, 0] += log.sum()
        total[:, 1] += share.sum(axis=0)
        total[:, 2:2 + d] += share.T @ x
        for c in range(k):
            total[c, 2 + d:] += ((share[:, c:c + 1] * x).T @ x).ravel()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), *map(pa.array, total.T)], ["component", *(f"v{i}" for i in range(total.shape[1]))])


def _round(points: DataFrame, model: Mixture | np.ndarray, d: int, ridge: float) -> tuple[Mixture, float]:
    """The next parameters, and the mean log density of the rows under ``model``."""
    bc = points.sparkSession.sparkContext.broadcast(model)
    columns = [f"v{i}" for i in range(2 + d + d * d)]
    sums = points.mapInArrow(partial(_moments, bc=bc, d=d), "component long, " + ", ".join(f"{c} double" for c in columns))
    table = sums.groupBy("component").agg(*[F.sum(c).alias(c) for c in columns]).orderBy("component").toPandas()
    bc.unpersist()
    values = table[columns].to_numpy()
    size = values[:, 1]
    mass = np.maximum(size, np.finfo(float).tiny)
    means = values[:, 2:2 + d] / mass[:, None]
    covariances = values[:, 2 + d:].reshape(-1, d, d) / mass[:, None, None] - means[:, :, None] * means[:, None, :] + ridge * np.eye(d)
    order = np.argsort(-size, kind="stable")
    return Mixture((size / size.sum())[order], means[order], covariances[order]), float(values[0, 0] / size.sum())


def fit_mixture(points: DataFrame, centres: np.ndarray, ridge: float = 0.001, tol: float = 1e-5, max_rounds: int = 1000) -> Mixture:
    """Fit a mixture to ``points`` (``id``, ``x``), starting from the partition by nearest ``centres``.

    Ends once a round raises the mean log density by less than ``tol``.
    ``ridge`` is added to the variances, so that no component collapses.
    """
    d = centres.shape[1]
    model, _ = _round(points, centres, d, ridge)
    last = -math.inf
    for _ in range(max_rounds):
        better, density = _round(points, model, d, ridge)
        if density - last < tol:
            return model
        model, last = better, density
    raise RuntimeError(f"the mixture still improves after {max_rounds} rounds")


def _scored(batches: Iterator[pa.RecordBatch], bc, d: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        share, _ = bc.value.memberships(column_matrix(batch, "x", d))
        flat = pa.ListArray.from_arrays(pa.array(np.arange(len(share) + 1) * share.shape[1], pa.int32()), pa.array(share.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(share.argmax(axis=1), pa.int32()), flat], ["id", "segment", "probabilities"])


def membership(points: DataFrame, model: Mixture) -> DataFrame:
    """(``id``, ``segment``, ``probabilities``) of ``points``; ties go to the lower segment."""
    bc = points.sparkSession.sparkContext.broadcast(model)
    return points.select("id", "x").mapInArrow(partial(_scored, bc=bc, d=model.means.shape[1]), "id long, segment int, probabilities array<double>")
