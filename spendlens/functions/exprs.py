"""Column-expression helpers shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions so
that the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def md5_uniform(text: Column) -> Column:
    """A portable uniform draw in [0, 1): the first 8 hex digits of MD5(text) / 2^32.

    The same value can be computed by any engine with MD5, which makes
    resamples reproducible across engines and independent of partitioning.
    """
    return F.conv(F.substr(F.md5(text), F.lit(1), F.lit(8)), 16, 10).cast("double") / F.lit(TWO_POW_32)


def poisson1_cdf(max_w: int = 16) -> list[float]:
    """P(Poisson(1) <= w) for w = 0..max_w."""
    out, term, total = [], math.exp(-1.0), 0.0
    for w in range(max_w + 1):
        total += term
        out.append(total)
        term /= w + 1
    return out


def poisson1_weight(u: Column, max_w: int = 16) -> Column:
    """Smallest w >= 0 with P(Poisson(1) <= w) > u (inverse-CDF sampling).

    ``u`` is referenced once per threshold, so pass a column, not an
    expensive expression.
    """
    cdf = poisson1_cdf(max_w)
    out = F.when(u < F.lit(cdf[0]), F.lit(0))
    for w, c in enumerate(cdf[1:], start=1):
        out = out.when(u < F.lit(c), F.lit(w))
    return out.otherwise(F.lit(max_w + 1)).cast("int")


def bootstrap_uniform(replicate: Column, key: Column) -> Column:
    """u for one (replicate, key): MD5 of the ASCII text 'replicate:key'."""
    return md5_uniform(F.concat_ws(":", replicate.cast("string"), key.cast("string")))


def adjusted_skewness(x: Column) -> Column:
    """Bias-corrected sample skewness G1 = g1 * sqrt(n(n-1)) / (n-2).

    NULL for fewer than three values and 0 for a constant column.
    """
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.min(x) == F.max(x), F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def exact_mean_1dp(x: Column) -> Column:
    """Mean of an integer column, rounded to one place half to even on the exact value."""
    return F.bround(F.sum(x.cast("decimal(38,0)")) / F.count(x).cast("decimal(20,0)"), 1).cast("double")


def exact_pct_1dp(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded to one place half to even on the exact value."""
    return F.bround(
        (part.cast("decimal(20,0)") * F.lit(100)) / whole.cast("decimal(20,0)"), 1
    ).cast("double")


def squared_distance(cols: Sequence[Column], centre: Sequence[float]) -> Column:
    """Sum of squared differences between feature columns and a fixed point."""
    total = None
    for c, v in zip(cols, centre):
        diff = c - F.lit(float(v))
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest_centre(cols: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """struct(d2, cluster) of the nearest fixed centre; ties go to the lower cluster."""
    cands = [
        F.struct(squared_distance(cols, c).alias("d2"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)
    ]
    return F.array_min(F.array(*cands))


def collect_bounded(df: DataFrame, max_rows: int = 10_000) -> list[Row]:
    """All rows of a small table; raises if it has more than ``max_rows``, so none is lost without notice."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {df.columns}")
    return rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    Lookup tables are small by promise; the check keeps a join from
    broadcasting a table that turned out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
