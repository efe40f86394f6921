"""Hard negatives for contrastive training: near an anchor, but of another label.

Rows are dealt evenly over trees, whatever their labels, and anchors into
blocks; every tree meets every block in a task of its own.  A tree is an R-tree
packed by sort-tile-recursion.  The bounds of a box give an interval for the
inner product of an anchor with every vector inside, so a search opens the most
promising boxes first and skips those outside the wanted window of scores or
below the worst result that it already needs.  The few best rows of each tree
are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.blocks import groups
from spendlens.llm.tables import staged

LEAF, FAN, OPENED = 64, 8, 8  # vectors in a leaf, leaves in an inner box, boxes opened at once


def _scaled(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """Vectors as whole numbers, floor(scale * x); those that can't be compared are left out."""
    for batch in batches:
        vectors, keep = [], []
        for row, v in enumerate(batch.column("embedding")):
            if v.is_valid and len(v.values) and not v.values.null_count:
                x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(x).all() and np.abs(x := np.floor(scale * x)).max() ** 2 * len(x) < 2.0**62:
                    vectors.append(x.astype("<i4").tobytes() if np.abs(x).max() < 2**31 else x.astype("<i8").tobytes())
                    keep.append(row)
        taken = batch.take(pa.array(keep, pa.int64()))
        sizes = pa.array([len(batch.column("embedding")[row]) for row in keep], pa.int32())
        yield pa.RecordBatch.from_arrays([taken.column("vec_id"), taken.column("label"), sizes, pa.array(vectors, pa.binary())], ["vec_id", "label", "width", "vec"])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers: as doubles if all inner products are exact in them, else as 64-bit integers."""
    rows = [np.frombuffer(v, "<i4" if len(v) == 4 * width else "<i8") for v in vectors.to_pylist()]
    m = np.array(rows, np.int64).reshape(len(rows), width)
    return m.astype(np.float64) if float(np.abs(m).max(initial=0)) ** 2 * width < 2**52 else m


class Tree:
    """An R-tree over vectors of whole numbers.  Each leaf holds vectors of one label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.lexsort([ids, labels])
        widest = np.argsort(-vectors.astype(np.float64).var(axis=0), kind="stable")[:3]
        leaves = []
        for rows in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
            leaves += self._tiles(rows, vectors, list(widest))
        self.ids, self.labels, self.vectors, self.leaves = ids, labels, vectors, leaves
        self.label = np.array([labels[rows[0]] for rows in leaves])
        self.low = np.array([vectors[rows].min(axis=0) for rows in leaves])
        self.high = np.array([vectors[rows].max(axis=0) for rows in leaves])
        cuts = np.flatnonzero(np.diff(self.label, prepend=self.label[0] - 1))
        starts = np.concatenate([np.arange(a, b, FAN) for a, b in zip(cuts, [*cuts[1:], len(leaves)], strict=True)])
        self.inner = np.split(np.arange(len(leaves)), starts[1:])
        self.inner_label = self.label[starts]
        self.inner_low, self.inner_high = np.minimum.reduceat(self.low, starts), np.maximum.reduceat(self.high, starts)

    def _tiles(self, rows: np.ndarray, vectors: np.ndarray, axes: list[int]) -> list[np.ndarray]:
        """Cut ``rows`` into slabs along the first axis, those along the next, and so on, until leaves are full."""
        leaves = -(-len(rows) // LEAF)
        if leaves <= 1:
            return [rows]
        slabs = leaves if len(axes) == 1 else round(leaves ** (1 / len(axes)) + 0.5)
        rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
        parts = [part for part in np.array_split(rows, slabs) if len(part)]
        return parts if len(axes) == 1 else [tile for part in parts for tile in self._tiles(part, vectors, axes[1:])]

    @staticmethod
    def _interval(q: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of ``q`` with any point of each box."""
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        return low @ up + high @ down, high @ up + low @ down

    def search(self, q: np.ndarray, label: int, same: bool, least: np.ndarray, most: np.ndarray, count: int, own: int | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores from ``least`` to ``most``: ids and scores of its first ``count`` rows.

        Rows have the given ``label`` if ``same``, otherwise another one; higher
        scores come first, then smaller ids; ``own`` is left out.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, q.dtype)) for _ in least]
        worst = least.astype(q.dtype)  # what a box must reach to matter to each window
        inner = np.flatnonzero((self.inner_label == label) == same)
        inner_bottom, inner_top = self._interval(q, self.inner_low[inner], self.inner_high[inner])
        order = np.argsort(-inner_top, kind="stable")
        bottom, top, leaf = np.zeros(0, q.dtype), np.zeros(0, q.dtype), np.zeros(0, np.int64)
        while len(order) or len(leaf):
            if len(order) and (not len(leaf) or inner_top[order[0]] >= top[0]):
                opened, order = order[:OPENED], order[OPENED:]
                opened = opened[self._wanted(inner_bottom[opened], inner_top[opened], worst, most)]
                if not len(opened):
                    continue
                inside = np.concatenate([self.inner[i] for i in inner[opened]])
                low, high = self._interval(q, self.low[inside], self.high[inside])
                leaf, bottom, top = np.concatenate([leaf, inside]), np.concatenate([bottom, low]), np.concatenate([top, high])
                best = np.argsort(-top, kind="stable")
                leaf, bottom, top = leaf[best], bottom[best], top[best]
                continue
            opened = leaf[:OPENED][self._wanted(bottom[:OPENED], top[:OPENED], worst, most)]
            leaf, bottom, top = leaf[OPENED:], bottom[OPENED:], top[OPENED:]
            if not len(opened):
                continue
            rows = np.concatenate([self.leaves[i] for i in opened])
            scores = self.vectors[rows] @ q
            for w in range(len(least)):
                fits = np.flatnonzero((scores >= worst[w]) & (scores <= most[w]) & (self.ids[rows] != own if own is not None else True))
                if len(fits):
                    ids, s = np.concatenate([found[w][0], self.ids[rows[fits]]]), np.concatenate([found[w][1], scores[fits]])
                    first = np.lexsort([ids, -s])[:count]
                    found[w] = ids[first], s[first]
                    if len(first) == count:
                        worst[w] = s[first[-1]]
        return found

    @staticmethod
    def _wanted(bottom: np.ndarray, top: np.ndarray, worst: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which boxes may hold a row for some window; a box that only equals the worst result may hold a smaller id."""
        return ((top[:, None] >= worst) & (bottom[:, None] <= most)).any(axis=1)


def _searched(batches: Iterator[pa.RecordBatch], count: int, window: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    """Search the tree of each unit of work for its anchors: for rows of their label or, given a window, of others."""
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "found_score"]
    for group in groups(batches, ["width", "tree", "block"]):
        asks = group.column("asks").to_numpy(zero_copy_only=False).astype(bool)
        if asks.all() or not asks.any():
            continue
        ids, labels = (group.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
        vectors = _matrix(group.column("vec"), group.column("width")[0].as_py())
        tree = Tree(ids[~asks], labels[~asks], vectors[~asks])
        out: list[list] = [[] for _ in names]
        for row in np.flatnonzero(asks):
            if window is None:
                positives = [(None, None)]
                least, most = np.array([-2.0**63]), np.array([2.0**63])
                if vectors.dtype == np.int64:
                    least, most = np.array([-2**62]), np.array([2**62])
            else:
                positives = [(p["id"], p["score"]) for p in group.column("positives")[int(row)].as_py()]
                least = np.array([-(-window[0] * s // 100) for _, s in positives], vectors.dtype)
                most = np.array([window[1] * s // 100 for _, s in positives], vectors.dtype)
            results = tree.search(vectors[row], labels[row], window is None, least, most, count, ids[row])
            for (positive, score), (found, scores) in zip(positives, results, strict=True):
                for column, values in zip(out, ([ids[row]] * len(found), [positive] * len(found), [score] * len(found), found.tolist(), scores.astype(np.int64).tolist()), strict=True):
                    column.extend(values)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names)


def _first(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows found for each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("found_score"), "found_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256, tree_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """Mine ``vectors`` (``vec_id`` long, ``label`` int, ``embedding`` array) for hard negatives.

    Anchors are the rows whose id ``every`` divides.  Scores are inner products
    of the vectors' parts as whole numbers, floor(``scale`` x); higher ones
    come first, then smaller ids.  An anchor's positives are its first other
    rows of the same label.  For each anchor and positive the result has the
    first rows of other labels whose score lies within ``window`` percent of the
    positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector, or with null or non-finite parts, take
    no part; nor do those with parts so large that a score could pass 64 bits.
    Of rows that repeat an id, the smallest label and vector count.  Vectors of
    different lengths never meet.  Other columns are ignored.
    """
    rows = vectors.where("vec_id is not null and label is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    rows = rows.mapInArrow(partial(_scaled, scale=float(scale)), "vec_id long, label long, width int, vec binary")
    rows = staged(rows.groupBy("vec_id").agg(F.min(F.struct("label", "width", "vec")).alias("v")).select("vec_id", "v.*"), "scaled_vectors")
    total = rows.count()
    trees, blocks = -(-total // tree_rows) or 1, -(-total // (every * block_rows)) or 1
    anchors = rows.where(F.col("vec_id") % every == 0)
    scores = "array<struct<id:bigint,score:bigint>>"

    def numbers(end: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(end - 1).cast("long")))

    def met(asking: DataFrame, count: int, limits: tuple[int, int] | None) -> DataFrame:
        """Bring every tree together with every block of anchors."""
        held = rows.select("*", F.lit(None).cast(scores).alias("positives"), F.lit(0).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(trees)).alias("tree"), numbers(blocks).alias("block"))
        asks = asking.select(*rows.columns, "positives", F.lit(1).alias("asks"), numbers(trees).alias("tree"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"))
        keys = ["width", "tree", "block"]
        units = held.unionByName(asks).repartition(*keys).sortWithinPartitions(*keys)
        return units.mapInArrow(partial(_searched, count=count, window=limits), "anchor_id long, positive_id long, positive_score long, found_id long, found_score long")

    near = _first(met(anchors.withColumn("positives", F.lit(None).cast(scores)), positives, None), ["anchor_id"], positives)
    pairs = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("found_id").alias("id"), F.col("found_score").alias("score"))).alias("positives"))
    asking = staged(anchors.join(pairs, "vec_id"), "anchors")
    found = _first(met(asking, negatives, window), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("found_score").alias("negative_score"))
