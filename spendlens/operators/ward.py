"""Ward agglomerative clustering over bounded weighted summaries.

Spark reduces the rows to at most ``max_leaves`` weighted leaves (see
``cells``): the merge cost of two groups depends only on their sizes and
means.  A table with few distinct points has one leaf for each, and its tree is
exactly Ward's.  Only the leaves are merged on the driver.  Rows are labelled
again by Spark: nearest leaf, then a broadcast join of the (leaf, k, cluster)
cut table, bounded by ``max_leaves`` x cuts.

Merge height follows the usual Ward convention for Euclidean input:
sqrt(2 * na * nb / (na + nb)) * |ca - cb|.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.cells import summarise
from spendlens.operators.kmeans import nearest_rows


@dataclass
class WardTree:
    """Leaves (centroid, size) and merges (left, right, height, size); node ids >= L are merges.

    Rows belong to the leaf with the nearest of ``anchors``, by default its centroid.
    ``exact`` says that each leaf holds one distinct point.
    """

    centres: np.ndarray
    sizes: np.ndarray
    merges: np.ndarray
    exact: bool
    anchors: np.ndarray | None = None

    def cut(self, k: int) -> np.ndarray:
        """Cluster of each leaf when the last k-1 merges are undone; numbered by size, then first leaf."""
        leaves = len(self.sizes)
        parent = np.arange(2 * leaves)
        for step, (a, b, _, _) in enumerate(self.merges[: max(0, leaves - k)]):
            parent[int(a)] = parent[int(b)] = leaves + step

        def root(i):
            while parent[i] != i:
                i = parent[i]
            return i

        roots = np.array([root(i) for i in range(leaves)])
        groups = {}
        for leaf, r in enumerate(roots):
            groups.setdefault(r, []).append(leaf)
        order = sorted(groups.values(), key=lambda g: (-float(self.sizes[g].sum()), g[0]))
        labels = np.zeros(leaves, dtype=np.int32)
        for c, g in enumerate(order):
            labels[g] = c
        return labels


def ward_merge(centres: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ward merges of weighted points: rows (left, right, height, size), heights non-decreasing."""
    leaves = len(sizes)
    c = centres.astype(float).copy()
    n = sizes.astype(float).copy()
    node = np.arange(leaves)
    active = np.ones(leaves, dtype=bool)
    d2 = ((c[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    cost = (n[:, None] * n[None, :] / (n[:, None] + n[None, :])) * d2
    np.fill_diagonal(cost, np.inf)
    merges = []
    for step in range(leaves - 1):
        flat = int(np.argmin(cost))
        i, j = divmod(flat, leaves)
        if i > j:
            i, j = j, i
        delta = cost[i, j]
        size = n[i] + n[j]
        merges.append((min(node[i], node[j]), max(node[i], node[j]), float(np.sqrt(2.0 * delta)), size))
        c[i] = (n[i] * c[i] + n[j] * c[j]) / size
        n[i] = size
        node[i] = leaves + step
        active[j] = False
        cost[j, :] = np.inf
        cost[:, j] = np.inf
        others = np.nonzero(active)[0]
        others = others[others != i]
        dd = ((c[others] - c[i]) ** 2).sum(axis=1)
        row = n[others] * n[i] / (n[others] + n[i]) * dd
        cost[i, others] = row
        cost[others, i] = row
    return np.array(merges).reshape(-1, 4)


def build_tree(points: DataFrame, d: int, max_leaves: int = 512) -> WardTree:
    """Ward's tree over at most ``max_leaves`` cells of ``points`` (``id``, ``x``)."""
    cells = summarise(points, d, max_leaves)
    sizes = cells.weights[:, 0]
    return WardTree(cells.points, sizes, ward_merge(cells.points, sizes), cells.spread == 0, cells.centres)


def tree_frame(spark, tree: WardTree, show: int = 30) -> DataFrame:
    """Merge table (step, left, right, height, size) with the top ``show`` dendrogram nodes flagged."""
    total = len(tree.merges)
    rows = [(i + 1, int(a), int(b), float(h), float(s), i >= total - (show - 1), tree.exact)
            for i, (a, b, h, s) in enumerate(tree.merges)]
    return spark.createDataFrame(
        rows, "step int, left int, right int, height double, size double, top_node boolean, exact boolean")


def cut_labels(points: DataFrame, tree: WardTree, d: int, ks: Sequence[int]) -> DataFrame:
    """(id, ward_k{K}...) labels of every row for each cut K."""
    spark = points.sparkSession
    cuts = {k: tree.cut(k) for k in ks if k <= len(tree.sizes)}
    rows = [(leaf, *[int(cuts[k][leaf]) for k in cuts]) for leaf in range(len(tree.sizes))]
    schema = "leaf int, " + ", ".join(f"ward_k{k} int" for k in cuts)
    table = spark.createDataFrame(rows, schema)
    near = nearest_rows(points, tree.centres if tree.anchors is None else tree.anchors, d)
    return near.select("id", F.col("cluster").alias("leaf")).join(F.broadcast(table), "leaf").drop("leaf")
