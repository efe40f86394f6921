"""Wide vector input: embedding tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_vectors(df: DataFrame, col: str = "embedding", dim: int = 64) -> DataFrame:
    """Rows whose vector has exactly ``dim`` non-null, finite elements, cast to double."""
    vec = F.col(col).cast("array<double>")
    finite = F.forall(vec, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return (df.filter(F.col(col).isNotNull() & (F.size(F.col(col)) == dim))
            .withColumn(col, vec)
            .filter(finite))
