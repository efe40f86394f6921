"""Feature preparation: projection, ln(1+x) and standardization.

The fitted scaler is a d-row table.  Applying it turns the statistics into
literals of one projection, so scaling fuses with the scan in generated code
and needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES


@dataclass(frozen=True)
class Scaler:
    """Mean and scale of ln(1+x) per feature, in feature order."""

    features: tuple[str, ...]
    n: int
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def to_frame(self, spark) -> DataFrame:
        rows = [(f, i + 1, self.n, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]
        return spark.createDataFrame(rows, "feature string, position int, n bigint, mean double, scale double")


def fit_scaler(df: DataFrame, features: Sequence[str] = SPEND_FEATURES, log: bool = True) -> Scaler:
    """Mean and population standard deviation per feature (of ln(1+x) when ``log``).

    A constant feature gets a scale of 1, so it scales to 0.  Constancy is
    judged by the smallest and largest value, as the deviation of equal values
    merged from several partitions may differ from 0 by rounding.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(features):
        x = F.log1p(F.col(c).cast("double")) if log else F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"), (F.min(x) < F.max(x)).alias(f"varies{i}")]
    row = df.agg(*aggs).collect()[0]
    means = tuple(float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(features)))
    scales = tuple(float(row[f"s{i}"]) if row[f"varies{i}"] and row[f"s{i}"] else 1.0 for i in range(len(features)))
    return Scaler(tuple(features), int(row["n"]), means, scales)


def scaled_columns(scaler: Scaler, log: bool = True) -> dict[str, F.Column]:
    """Column expressions of the scaled features."""
    out = {}
    for c, m, s in zip(scaler.features, scaler.means, scaler.scales):
        x = F.log1p(F.col(c).cast("double")) if log else F.col(c).cast("double")
        out[c] = (x - F.lit(m)) / F.lit(s)
    return out


def apply_scaler(df: DataFrame, scaler: Scaler, id_col: str, log: bool = True,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Key, kept columns and the scaled features in fixed order."""
    cols = scaled_columns(scaler, log)
    return df.select(F.col(id_col), *[F.col(k) for k in keep], *[cols[c].alias(c) for c in scaler.features])
