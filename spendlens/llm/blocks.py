"""Comparing all members of a group with each other, in blocks.

A group of any size becomes units of work, one for each pair of its blocks, so
that no task holds a large group.  A unit returns a spanning forest of the
links it found instead of the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tables import staged


def block_pairs(members: DataFrame, key: str, most: int) -> DataFrame:
    """Copy each row to every unit it takes part in: (``low``, ``high``) name its two blocks, ``block`` the row's own.

    Groups of up to ``most`` rows are one unit.  The result is partitioned and
    sorted by unit.  ``members`` needs a long column ``node``.
    """
    large = staged(members.groupBy(key).count().where(F.col("count") > most).select(key, F.ceil(F.col("count") / most).alias("blocks")), "large_groups")
    block = F.when(F.col("blocks").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("node"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
    units = members.join(large, key, "left").select(*members.columns, block.alias("block"), other.alias("other"))
    units = units.select(*members.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return units.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Whole groups from batches sorted by ``keys``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        if rest and any(rest[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in keys):
            yield pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
            rest = []
        start = 0
        for cut in cuts:
            piece = batch.slice(start, cut - start)
            yield pa.Table.from_batches([*rest, piece]).combine_chunks().to_batches()[0] if rest else piece
            rest, start = [], cut
        rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks().to_batches()[0]


def forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """The links among (a, b) that join parts not joined yet."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        if (p := find(x)) != (q := find(y)):
            root[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept
