"""Principal components from a distributed covariance matrix.

Means come from one grouped aggregation; the centred Gram matrix is summed
per task with numpy and combined by a grouped sum over its d(d+1)/2 cells.
Only the d x d matrix reaches the driver, where it is diagonalised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class PCAModel:
    """Mean, unit components (rows), eigenvalues of all components, and d."""

    mean: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray

    @property
    def ratios(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)


def _gram_fn(mean: np.ndarray, d: int):
    iu = np.triu_indices(d)

    def run(batches):
        acc = np.zeros((d, d))
        n = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, d) - mean
            acc += x.T @ x
            n += len(x)
        yield pa.RecordBatch.from_pydict({"i": iu[0].astype(np.int32), "j": iu[1].astype(np.int32),
                                          "v": acc[iu], "n": np.full(len(iu[0]), n, dtype=np.int64)})
    return run


def covariance(df: DataFrame, vec: Column, d: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(mean, population covariance, n) of a vector column."""
    x = df.select(vec.alias("x"))
    means = (x.select(F.posexplode("x").alias("p", "v")).groupBy("p").agg(F.avg("v").alias("m"), F.count("v").alias("n"))
             .collect())
    mean = np.zeros(d)
    n = 0
    for r in means:
        mean[r["p"]] = r["m"]
        n = int(r["n"])
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
                           T.StructField("v", T.DoubleType()), T.StructField("n", T.LongType())])
    cells = (x.mapInArrow(_gram_fn(mean, d), schema).groupBy("i", "j").agg(F.sum("v").alias("v"))
             .collect())
    cov = np.zeros((d, d))
    for r in cells:
        cov[r["i"], r["j"]] = cov[r["j"], r["i"]] = r["v"]
    return mean, cov / max(n, 1), n


def fit_pca(df: DataFrame, vec: Column, d: int) -> PCAModel:
    """Eigen-decomposition of the population covariance, components in descending eigenvalue order.

    Each component is signed so that its largest absolute loading is positive.
    """
    mean, cov, _ = covariance(df, vec, d)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order].T
    for i in range(len(vecs)):
        lead = int(np.argmax(np.abs(vecs[i])))
        if vecs[i, lead] < 0:
            vecs[i] = -vecs[i]
    return PCAModel(mean, vecs, vals)


def loadings_frame(spark, model: PCAModel, features: Sequence[str], k: int = 2) -> DataFrame:
    """(component, feature, loading, variance_ratio, cumulative, top_feature)."""
    ratios = model.ratios
    rows = []
    for c in range(k):
        comp = model.components[c]
        top = features[int(np.argmax(np.abs(comp)))]
        cum = float(ratios[: c + 1].sum())
        rows += [(c + 1, f, float(comp[i]), float(ratios[c]), cum, top) for i, f in enumerate(features)]
    return spark.createDataFrame(
        rows, "component int, feature string, loading double, variance_ratio double, cumulative double, "
              "top_feature string")


def variance_frame(spark, model: PCAModel, k: int = 2) -> DataFrame:
    """(component, variance_ratio, cumulative, top_dimension) for the leading components."""
    ratios = model.ratios
    rows = [(c + 1, float(ratios[c]), float(ratios[: c + 1].sum()), int(np.argmax(np.abs(model.components[c]))))
            for c in range(k)]
    return spark.createDataFrame(rows, "component int, variance_ratio double, cumulative double, top_dimension int")


def project(cols: Sequence[Column], model: PCAModel, k: int = 2) -> list[Column]:
    """Scores of the centred vector on the leading components, as JVM expressions."""
    out = []
    for c in range(k):
        total = None
        for x, m, w in zip(cols, model.mean, model.components[c]):
            term = (x - F.lit(float(m))) * F.lit(float(w))
            total = term if total is None else total + term
        out.append(total)
    return out
