"""Agreement between segmentations: contingency counts, the adjusted Rand
index, reproducible bootstrap weights and ARI summaries.

The ARI needs only cell, row and column counts, so it is a grouped count
(combined map-side) followed by sums over at most K_a x K_b cells per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.exprs import TWO_POW_32, bootstrap_uniform, poisson1_cdf, poisson1_weight


def _pairs(x: Column) -> Column:
    x = x.cast("double")
    return x * (x - 1) / 2


def contingency(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Counts of each (a, b) label pair that occurs, per group."""
    return df.groupBy(*by, a, b).agg(F.count(F.lit(1)).alias("n"))


def ari_from_cells(cells: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., n, ari) from contingency cells ``(by..., a, b, n)``.

    With c(x) = x(x-1)/2: I = sum c(cell), A = sum c(row), B = sum c(col),
    E = A*B / c(n), ari = (I - E) / ((A + B)/2 - E), 1 when that is 0.
    Doubles avoid overflow of A*B.
    """
    by = list(by)
    if not by:
        out = ari_from_cells(cells.withColumn("_all", F.lit(0)), a, b, ["_all"])
        return out.drop("_all")
    cell = cells.groupBy(*by).agg(F.sum(_pairs(F.col("n"))).alias("I"), F.sum("n").alias("n"))
    rows = cells.groupBy(*by, a).agg(F.sum("n").alias("m")).groupBy(*by).agg(F.sum(_pairs(F.col("m"))).alias("A"))
    cols = cells.groupBy(*by, b).agg(F.sum("n").alias("m")).groupBy(*by).agg(F.sum(_pairs(F.col("m"))).alias("B"))
    joined = cell.join(rows, by).join(cols, by)
    expected = F.when(_pairs(F.col("n")) > 0, F.col("A") * F.col("B") / _pairs(F.col("n"))).otherwise(F.lit(0.0))
    denom = (F.col("A") + F.col("B")) / 2 - expected
    ari = F.when(denom == 0, F.lit(1.0)).otherwise((F.col("I") - expected) / denom)
    return joined.select(*by, F.col("n").cast("long").alias("n"), ari.alias("ari"))


def adjusted_rand(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Chance-corrected agreement of two label columns, per group."""
    return ari_from_cells(contingency(df, a, b, by), a, b, by)


def label_contingency(df: DataFrame, a: str, b: str) -> DataFrame:
    """Cells (segment_a, segment_b, n) that occur, with row and column percents."""
    cells = contingency(df, a, b).select(F.col(a).alias("segment_a"), F.col(b).alias("segment_b"), "n")
    row = F.sum("n").over(Window.partitionBy("segment_a"))
    col = F.sum("n").over(Window.partitionBy("segment_b"))
    return cells.select("segment_a", "segment_b", "n", (F.lit(100.0) * F.col("n") / row).alias("row_pct"),
                        (F.lit(100.0) * F.col("n") / col).alias("col_pct"))


def bootstrap_weights(keys: DataFrame, id_col: str = "account_id", replicates: int = 50) -> DataFrame:
    """Poisson(1) resampling weights per (replicate, key); weight 0 marks out-of-bag.

    u = first 8 hex digits of MD5('replicate:key') / 2^32 and the weight is
    the inverse Poisson CDF at u, so a replicate never depends on how the
    rows are partitioned and no row is ever copied.
    """
    rep = keys.select(F.col(id_col), F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    drawn = rep.withColumn("_u", bootstrap_uniform(F.col("replicate"), F.col(id_col)))
    w = poisson1_weight(F.col("_u"))
    return drawn.select(F.col("replicate").cast("int"), F.col(id_col), w.alias("weight"),
                        (w == 0).alias("out_of_bag"))


def _weigh(batches: Iterator[pa.RecordBatch], replicates: int, out: str) -> Iterator[pa.RecordBatch]:
    """The rows of a task with their weights instead of ``_drawn``, 8 hexadecimal digits for each replicate."""
    cdf = poisson1_cdf()
    for batch in batches:
        drawn = np.frombuffer(bytes.fromhex("".join(batch.column("_drawn").to_pylist())), ">u4") / TWO_POW_32
        weights = np.searchsorted(cdf, drawn, side="right").astype(np.int32)
        lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * replicates, weights)
        kept = [name for name in batch.schema.names if name != "_drawn"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), lists], [*kept, out])


def with_weight_vector(df: DataFrame, id_col: str, replicates: int, out: str = "w") -> DataFrame:
    """Add ``out``: array<int> of the replicate weights 1..replicates of each key, equal to those of ``bootstrap_weights``."""
    digits = [F.substr(F.md5(F.concat_ws(":", F.lit(str(r)), F.col(id_col).cast("string"))), F.lit(1), F.lit(8)) for r in range(1, replicates + 1)]
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))])
    return df.withColumn("_drawn", F.concat(*digits)).mapInArrow(partial(_weigh, replicates=replicates, out=out), schema)


def out_of_bag(replicate: Column, key: Column) -> Column:
    """True when the key is not drawn in the replicate: u < P(Poisson(1) = 0) = e^-1."""
    return bootstrap_uniform(replicate, key) < F.lit(math.exp(-1.0))


def summarize_ari(df: DataFrame, value: str = "ari", by: Sequence[str] = (), threshold: float = 0.75) -> DataFrame:
    """Mean, median, sample std, min, max, quartiles, pass rate and run count, per group."""
    x = F.col(value)
    q = F.percentile(x, [0.25, 0.5, 0.75])
    agg = (df.filter(x.isNotNull() & ~F.isnan(x)).groupBy(*by)
           .agg(F.count(x).cast("int").alias("runs"), F.avg(x).alias("mean"), q.alias("q"),
                F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"),
                F.avg((x >= F.lit(threshold)).cast("double")).alias("pass_rate")))
    return agg.select(*by, "runs", "mean", F.col("q")[1].alias("median"), "std", "min", "max",
                      F.col("q")[0].alias("q25"), F.col("q")[2].alias("q75"), "pass_rate",
                      F.lit(float(threshold)).alias("threshold"))
