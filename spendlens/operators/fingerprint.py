"""Order-independent identity of a keyed table.

Each row is hashed with SHA-256; the row hashes are cut into four 15-digit
hex slices and summed as exact decimals, and the count and sums are hashed
again.  Sums commute, so the result ignores row order and partitioning;
callers pass distinct rows so repeats do not count twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """One row: n_rows and a 64-digit lower-case hex fingerprint of (key, values)."""
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in [id_col, *cols]])
    h = F.sha2(text, 256)
    slices = [F.conv(F.substr(h, F.lit(1 + 15 * i), F.lit(15)), 16, 10).cast("decimal(38,0)") for i in range(4)]
    agg = df.select(*[s.alias(f"p{i}") for i, s in enumerate(slices)]).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(f"p{i}").alias(f"p{i}") for i in range(4)])
    digest = F.sha2(F.concat_ws(":", F.col("n_rows").cast("string"),
                                *[F.col(f"p{i}").cast("string") for i in range(4)]), 256)
    return agg.select(F.col("n_rows").cast("long"), digest.alias("fingerprint"))
