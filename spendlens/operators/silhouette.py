"""Silhouette coefficients with plain Euclidean distance.

Exact mode packs the rows into blocks and compares every pair of blocks once:
the distances between two blocks, never held as a whole, add to the sums of
both.  A task reads two groups of blocks where they lie, so rows are not copied
for each pair, and adds up what it finds for each row before it is shuffled.
There are a few groups for each core whatever the number of rows, so the shuffle
grows with the rows and not with their pairs.  One pass serves every label column.

Sampled mode scores a bounded set of anchors (the ``m`` rows with the smallest
key hash) exactly against all rows: the anchors are broadcast (size proven by
``m``) and every partition streams its rows past them.  Cost is m x n.

Both modes add up distance sums per cluster.  Where a mean over squared distances will do, ``squared_silhouettes``
scores all rows without comparing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.ranking import position_within
from spendlens.storage import materialize

MAX_CLUSTERS = 1_000
BLOCK_VALUES = 4_000_000  # coordinates and cluster sums of a block
GROUP_VALUES = 16_000_000  # the same of a group of blocks
PIECE = 4_096  # rows of a block that are scored together

PARTIAL_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("j", T.IntegerType()), T.StructField("own", T.IntegerType()),
    T.StructField("dsum", T.ArrayType(T.DoubleType())), T.StructField("cnt", T.ArrayType(T.LongType())),
])

PARTIAL_ARROW = pa.schema([("id", pa.int64()), ("j", pa.int32()), ("own", pa.int32()),
                           ("dsum", pa.list_(pa.float64())), ("cnt", pa.list_(pa.int64()))])


def _lifted(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two forms of the points: the first of one table times the second of another gives all squared distances."""
    xx, one = np.einsum("ij,ij->i", x, x), np.ones(len(x))
    return np.column_stack([-2.0 * x, xx, one]), np.vstack([x.T, one, xx])


def _between(a: np.ndarray, left: np.ndarray, r: np.ndarray, right: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Euclidean distance matrix of points and their lifted forms (BLAS); close pairs, where it cancels, by their differences."""
    d2 = np.matmul(left, right, out=out)
    close = 1e-8 * (left[:, -2].max() + right[-1].max())
    if d2.min() <= close:
        near = np.flatnonzero(d2.min(axis=1) <= close)
        i, j = np.nonzero(d2[near] <= close)
        for s in range(0, len(i), 100_000):
            rows, cols = near[i[s:s + 100_000]], j[s:s + 100_000]
            d2[rows, cols] = ((a[rows] - r[cols]) ** 2).sum(axis=1)
    return np.sqrt(d2, out=d2)


def _distances(a: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Euclidean distance matrix of two non-empty tables."""
    return _between(a, _lifted(a)[0], r, _lifted(r)[1])


def _partials(ids, xa, la, xr, lr, sizes):
    """Per anchor and label column: distance sums and counts to every cluster (dense arrays).

    Labels are dense cluster indices 0..K_j-1 (-1 when unlabelled); ``sizes``
    holds K_j per label column.  Returns {j: (anchor ids, own index,
    sums (n, K_j), counts (K_j,))}.
    """
    out = {}
    if len(ids) == 0 or xr.shape[0] == 0:
        return out
    onehots = []
    for j, k in enumerate(sizes):
        ref = lr[:, j]
        onehot = np.zeros((len(ref), k))
        keep = np.nonzero(ref >= 0)[0]
        onehot[keep, ref[keep]] = 1.0
        onehots.append(onehot)
    parts = {j: [] for j in range(len(sizes))}
    for start in range(0, len(ids), 1024):
        sl = slice(start, start + 1024)
        dist = _distances(xa[sl], xr)
        for j in range(len(sizes)):
            own = la[sl, j]
            rows = np.nonzero(own >= 0)[0]
            if rows.size:
                parts[j].append((ids[sl][rows], own[rows], (dist[rows] @ onehots[j])))
    for j, chunks in parts.items():
        if chunks:
            out[j] = (np.concatenate([c[0] for c in chunks]), np.concatenate([c[1] for c in chunks]),
                      np.concatenate([c[2] for c in chunks]), onehots[j].sum(axis=0).astype(np.int64))
    return out


def _as_table(parts) -> pa.Table:
    if not parts:
        return PARTIAL_ARROW.empty_table()
    tables = []
    for j, (ids, own, sums, counts) in parts.items():
        n, k = sums.shape
        tables.append(pa.table({
            "id": pa.array(ids, pa.int64()), "j": pa.array(np.full(n, j, dtype=np.int32)),
            "own": pa.array(own.astype(np.int32)),
            "dsum": pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * k), pa.array(sums.ravel())),
            "cnt": pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * k),
                                            pa.array(np.tile(counts, n)))}, schema=PARTIAL_ARROW))
    return pa.concat_tables(tables)


def _matrix(table: pa.Table | pa.RecordBatch, name: str, width: int, dtype=float) -> np.ndarray:
    """The values of an array column, ``width`` to a row."""
    col = table.column(name)
    values = (col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col).flatten()
    return values.to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(-1, width)


def _members(labels: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """Membership of rows in the clusters of all label columns side by side, as 0 and 1."""
    out = np.zeros((len(labels), sum(sizes)))
    for j, first in enumerate(np.cumsum([0, *sizes[:-1]])):
        rows = np.flatnonzero(labels[:, j] >= 0)
        out[rows, first + labels[rows, j]] = 1.0
    return out


def _pack(batches: Iterator[pa.RecordBatch], tile_rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of a task as one group of blocks, each packed into one row."""
    group, blocks, held = TaskContext.get().partitionId(), count(), []

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        columns = [rows.column("id"), rows.column("x").flatten(), rows.column("lab").flatten()]
        return pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([next(blocks)], pa.int32()),
                                           *(pa.ListArray.from_arrays([0, len(c)], c) for c in columns)], ["group", "block", "id", "x", "lab"])

    for batch in batches:
        while batch.num_rows:
            room = tile_rows - sum(b.num_rows for b in held)
            held.append(batch.slice(0, room))
            batch = batch.slice(room)
            if held[-1].num_rows == room:
                yield block()
                held.clear()
    if held:
        yield block()


def _pair_sums(x: np.ndarray, mx: np.ndarray, y: np.ndarray, my: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Summed distances of each row of ``x`` to the clusters in ``y`` and, unless both are the same, the other way round."""
    to_y, to_x = np.zeros((len(x), my.shape[1])), np.zeros((mx.shape[1], len(y)))
    left, right = _lifted(x)[0], _lifted(y)[1]
    room = np.empty((256, 256))
    for t in range(0, len(y), 256):  # small enough for the processor's cache
        ys = slice(t, t + 256)
        beside = np.ascontiguousarray(right[:, ys])
        for s in range(0, len(x), 256):
            xs = slice(s, s + 256)
            dist = _between(x[xs], left[xs], y[ys], beside, room[:len(x) - s, :len(y) - t])
            to_y[xs] += dist @ my[ys]
            if not same:
                to_x[:, ys] += mx[xs].T @ dist
    return to_y, to_x.T


def _compare(batches: Iterator[pa.RecordBatch], d: int, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """Distance sums of all blocks of a task, in pieces; a block's comparison with itself gives its keys and labels."""
    total: dict[tuple[int, int], np.ndarray] = {}

    def piece(at: tuple[int, int], start: int, *lists: pa.Array) -> pa.RecordBatch:
        place = [pa.array([v], pa.int32()) for v in (*at, start // PIECE)]
        return pa.RecordBatch.from_arrays([*place, *(pa.ListArray.from_arrays([0, len(c)], c) for c in lists)], ["group", "block", "piece", "id", "lab", "sums"])

    for pair in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        (p, x, lx), (q, y, ly) = (((pair.column(f"{side}_group")[0].as_py(), pair.column(f"{side}_block")[0].as_py()),
                                   _matrix(pair, f"{side}_x", d), _matrix(pair, f"{side}_lab", len(sizes), np.int64)) for side in "lr")
        to_y, to_x = _pair_sums(x, _members(lx, sizes), y, _members(ly, sizes), p == q)
        for at, sums in [(p, to_y)] if p == q else [(p, to_y), (q, to_x)]:
            if at in total:
                total[at] += sums
            else:
                total[at] = np.ascontiguousarray(sums)
        if p == q:
            for s in range(0, len(lx), PIECE):
                yield piece(p, s, pair.column("l_id").flatten()[s:s + PIECE], pa.array(lx[s:s + PIECE].ravel()), pa.array([], pa.float64()))
    for at, sums in total.items():
        for s in range(0, len(sums), PIECE):
            yield piece(at, s, pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array(sums[s:s + PIECE].ravel()))


def _score(parts: pa.Table, counts: np.ndarray, sizes: list[int]) -> pa.Table:
    """Add up a piece's sums over all groups and score its rows under each label column."""
    ids, lab = parts.column("id").combine_chunks().flatten(), _matrix(parts, "lab", len(sizes), np.int64)
    total = _matrix(parts, "sums", len(ids) * sum(sizes)).sum(axis=0).reshape(len(ids), -1)
    tables = []
    for j, first in enumerate(np.cumsum([0, *sizes[:-1]])):
        rows = np.flatnonzero(lab[:, j] >= 0)
        own, n, sums = lab[rows, j], counts[first:first + sizes[j]], total[rows, first:first + sizes[j]]
        at = np.arange(len(rows))
        a = np.where(n[own] > 1, sums[at, own] / np.maximum(n[own] - 1, 1), 0.0)
        means = sums / np.maximum(n, 1)
        means[at, own] = np.inf
        b = means.min(axis=1)
        most = np.maximum(a, b)
        s = np.where((n[own] <= 1) | (most == 0), 0.0, (b - a) / np.where((most == 0) | np.isinf(b), 1.0, most))
        alone = np.full(len(rows), sizes[j] < 2)
        tables.append(pa.table({"id": ids.take(pa.array(rows)), "j": np.full(len(rows), j, np.int32), "own": own.astype(np.int32),
                                "a": a, "b": pa.array(b, mask=alone), "s": pa.array(s, mask=alone)}))
    return pa.concat_tables(tables)


def _points(df: DataFrame, id_col: str, features: Sequence[str], label_cols: Sequence[str]):
    """(id, x, lab) with labels mapped to dense cluster indices, the index values per column, and K per column."""
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(j).alias("j"), F.col(c).cast("long").alias("v"))
                                            for j, c in enumerate(label_cols)])))
    limit = MAX_CLUSTERS * len(label_cols)
    found = stacked.filter(F.col("v").isNotNull()).distinct().limit(limit + 1).collect()
    values = [sorted(r["v"] for r in found if r["j"] == j) for j in range(len(label_cols))]
    for c, vals in zip(label_cols, values):
        if len(vals) > MAX_CLUSTERS or len(found) > limit:
            raise ValueError(f"label column {c} has more than {MAX_CLUSTERS} clusters")
    dense = [F.coalesce(F.array_position(F.array(*[F.lit(v) for v in vals]), F.col(c)) - 1, F.lit(-1))
             if vals else F.lit(-1) for c, vals in zip(label_cols, values)]
    pts = df.select(F.col(id_col).cast("long").alias("id"),
                    F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
                    F.array(*[v.cast("long") for v in dense]).alias("lab"))
    return pts, values, [max(1, len(v)) for v in values]


def _finish(partials: DataFrame, label_cols: Sequence[str], values: list[list]) -> DataFrame:
    """Add up the per-block sums of each (id, label column) and score it: (id, label_col, segment, a, b, s).

    The blocks' arrays are shuffled once, by id; both sums then need no further shuffle.
    """
    cells = (partials.repartition("id").select("id", "j", "own", F.posexplode(F.arrays_zip("dsum", "cnt")).alias("c", "part"))
             .groupBy("id", "j", "own", "c").agg(F.sum("part.dsum").alias("total"), F.sum("part.cnt").alias("n")))
    mine, total, n = F.col("c") == F.col("own"), F.col("total"), F.col("n")
    scored = cells.groupBy("id", "j", "own").agg(
        F.max(F.when(mine, n)).alias("own_cnt"),
        F.coalesce(F.max(F.when(mine & (n > 1), total / (n - 1))), F.lit(0.0)).alias("a"),
        F.min(F.when(~mine & (n > 0), total / n)).alias("b"))
    s = (F.when(F.col("b").isNull(), F.lit(None).cast("double"))
         .when(F.col("own_cnt") <= 1, F.lit(0.0))
         .when(F.greatest(F.col("a"), F.col("b")) == 0, F.lit(0.0))
         .otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b"))))
    return _named(scored.withColumn("s", s), label_cols, values)


def _named(scored: DataFrame, label_cols: Sequence[str], values: list[list]) -> DataFrame:
    """Scores with the label column's name and the segment's own number."""
    names = F.element_at(F.array(*[F.lit(c) for c in label_cols]), F.col("j") + 1)
    segment = F.element_at(F.array(*[F.array(*[F.lit(v).cast("long") for v in vals]) if vals
                                     else F.array().cast("array<bigint>") for vals in values]),
                           F.col("j") + 1)
    return scored.select("id", names.alias("label_col"), F.element_at(segment, F.col("own") + 1).cast("int")
                         .alias("segment"), "a", "b", "s")


def silhouette_samples(df: DataFrame, id_col: str, features: Sequence[str], label_cols: Sequence[str],
                       tile_rows: int = 65_536) -> DataFrame:
    """Exact silhouette of every labelled row under each label column.

    Blocks hold at most ``tile_rows`` rows, fewer where rows are wide or clusters
    many, and there are several pairs of groups for each core.  The result
    is kept, so that reading it again does not compare the rows again.

    Output: (id, label_col, segment, a, b, s).  A row is a member of a label
    column's clustering only where its label is non-null.  a is the mean
    distance to the other members of its cluster, b the least mean distance
    to another cluster, s = (b - a) / max(a, b), 0 for singletons and for
    a = b = 0, NULL when only one cluster is present.
    """
    pts, values, sizes = _points(df, id_col, features, label_cols)
    pts = materialize(pts)
    n, d = pts.count(), len(features)
    cores = df.sparkSession.sparkContext.defaultParallelism
    tile_rows = max(1, min(tile_rows, BLOCK_VALUES // (d + sum(sizes))))
    groups = max(1, min(math.ceil(math.sqrt(8 * cores)), math.ceil(n / 1024)), math.ceil(n * (d + sum(sizes)) / GROUP_VALUES))
    packed = materialize(pts.repartition(groups).mapInArrow(partial(_pack, tile_rows=tile_rows), "group int, block int, id array<long>, x array<double>, lab array<long>"))
    left, right = (packed.select([F.col(c).alias(f"{side}_{c}") for c in packed.columns]) for side in "lr")
    pairs = left.hint("shuffle_replicate_nl").join(right, F.struct("l_group", "l_block") <= F.struct("r_group", "r_block"))
    sums = pairs.mapInArrow(partial(_compare, d=d, sizes=sizes), "group int, block int, piece int, id array<long>, lab array<long>, sums array<double>")
    present = [F.count_if(F.col("lab")[j] == c) for j, size in enumerate(sizes) for c in range(size)]
    counts = np.array(pts.agg(F.array(*present)).collect()[0][0])

    def score(parts: pa.Table) -> pa.Table:
        return _score(parts, counts, sizes)

    scored = sums.groupBy("group", "block", "piece").applyInArrow(score, "id long, j int, own int, a double, b double, s double")
    return materialize(_named(scored, label_cols, values))


def anchor_sample(df: DataFrame, id_col: str, m: int, seed: int = 42) -> DataFrame:
    """The ``m`` rows with the smallest hash of their key: a value-independent sample of bounded size."""
    h = F.xxhash64(F.col(id_col), F.lit(seed))
    return df.withColumn("_h", h).orderBy("_h", id_col).limit(m).drop("_h")


def _stream_fn(bc, d: int, sizes: list[int]):
    def run(batches):
        ids, xa, la = bc.value
        nlab = len(sizes)
        acc = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            table = pa.Table.from_batches([batch])
            got = _partials(ids, xa, la, _matrix(table, "x", d), _matrix(table, "lab", nlab, np.int64), sizes)
            for j, (aid, own, sums, counts) in got.items():
                if j in acc:
                    acc[j] = (aid, own, acc[j][2] + sums, acc[j][3] + counts)
                else:
                    acc[j] = (aid, own, sums, counts)
        if acc:
            yield from _as_table(acc).to_batches()
    return run


def sampled_silhouette_samples(df: DataFrame, id_col: str, features: Sequence[str], label_cols: Sequence[str],
                               m: int = 10_000, seed: int = 42) -> DataFrame:
    """Exact silhouettes of at most ``m`` hash-chosen anchors against all rows.

    The anchors' mean is an unbiased estimate of the mean silhouette; when
    m >= n every row is an anchor and the result is exact.  Each task adds
    up its batches before emitting one array row per anchor and label column.
    """
    pts, values, sizes = _points(df, id_col, features, label_cols)
    sample = anchor_sample(pts, "id", m, seed).toArrow()
    d, nlab = len(features), len(label_cols)
    anchors = (sample.column("id").to_numpy(), _matrix(sample, "x", d), _matrix(sample, "lab", nlab, np.int64))
    bc = df.sparkSession.sparkContext.broadcast(anchors)
    partials = pts.select("x", "lab").mapInArrow(_stream_fn(bc, d, sizes), PARTIAL_SCHEMA)
    return _finish(partials, label_cols, values)


def _squared_scores(batches: Iterator[pa.RecordBatch], clusters: dict[int, tuple[np.ndarray, ...]], d: int) -> Iterator[pa.RecordBatch]:
    """Number and summed silhouettes of a task's labelled rows per label column, from each cluster's label, size, mean and mean square."""
    found = {j: [0, 0.0] for j in clusters}
    for batch in batches:
        points = _matrix(batch, "x", d)
        for j, (label, size, mean, square) in clusters.items():
            known = batch.column(f"g{j}").is_valid().to_numpy(zero_copy_only=False)
            own_label = batch.column(f"g{j}").drop_null().to_numpy()
            step = max(1, 1_000_000 // len(label))
            for start in range(0, len(own_label), step):
                x, own = points[known][start:start + step], np.searchsorted(label, own_label[start:start + step])
                at, n = np.arange(len(own)), size[own]
                distance = np.maximum((x * x).sum(axis=1)[:, None] + square - 2.0 * x @ mean.T, 0.0)
                a = distance[at, own] * n / np.maximum(n - 1, 1)
                distance[at, own] = np.inf
                b = distance.min(axis=1)
                most = np.maximum(a, b)
                found[j][0] += len(own)
                found[j][1] += float(np.where((n > 1) & (most > 0), (b - a) / np.where(most > 0, most, 1.0), 0.0).sum())
    yield pa.RecordBatch.from_pydict({"j": pa.array(found, pa.int32()), "n": pa.array([n for n, _ in found.values()], pa.int64()),
                                      "s": pa.array([s for _, s in found.values()], pa.float64())})


def squared_silhouettes(df: DataFrame, features: Sequence[str], label_cols: Sequence[str]) -> dict[str, float | None]:
    """Mean silhouette per label column with squared Euclidean distances, over all labelled rows.

    The squared distances from a row to a whole cluster follow from the
    cluster's size, sum and sum of squares, so the work grows with rows x
    clusters and not with pairs of rows.  None where there are fewer than two
    clusters.  ``df`` is scanned twice, so it should be materialized.
    """
    d, xs = len(features), [F.col(c).cast("double") for c in features]
    rows = df.select(F.array(*xs).alias("x"), *[F.col(c).cast("long").alias(f"g{j}") for j, c in enumerate(label_cols)])
    stacked = rows.select("x", F.inline(F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"g{j}").alias("g")) for j in range(len(label_cols))])))
    values = [F.col("x")[i] for i in range(d)]
    stats = stacked.where("g is not null").groupBy("j", "g").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(v) for v in values], F.avg(sum(v * v for v in values))).orderBy("j", "g").toArrow()
    column = stats.column("j").to_numpy()
    table = np.column_stack([c.to_numpy() for c in stats.columns[2:]])
    clusters = {int(j): (stats.column("g").to_numpy()[column == j], *(table[column == j][:, part] for part in (0, slice(1, -1), -1)))
                for j in np.unique(column) if (column == j).sum() > 1}
    if not clusters:
        return dict.fromkeys(label_cols)
    scored = rows.mapInArrow(partial(_squared_scores, clusters=clusters, d=d), "j int, n long, s double").groupBy("j").agg(F.sum("s") / F.sum("n"))
    means = dict(map(tuple, scored.collect()))
    return {c: means.get(j) for j, c in enumerate(label_cols)}


def silhouette_score(samples: DataFrame) -> DataFrame:
    """Mean silhouette per label column with the number of clusters and rows scored."""
    return samples.groupBy("label_col").agg(
        F.count_distinct("segment").cast("int").alias("k"), F.count(F.lit(1)).alias("n_scored"),
        F.avg("s").alias("silhouette"))


def silhouette_profile(samples: DataFrame) -> DataFrame:
    """Coefficients ranked within each cluster, with cluster size and the overall mean.

    Sizes and means are grouped aggregates joined back by key; positions come
    from a range-bucketed ranking, so no task ever holds a whole cluster.
    """
    sizes = samples.groupBy("label_col", "segment").agg(F.count(F.lit(1)).alias("segment_size"))
    overall = samples.groupBy("label_col").agg(F.avg("s").alias("overall_mean"))
    ranked = position_within(samples, ["label_col", "segment"], "s", "id")
    return (ranked.join(F.broadcast(sizes), ["label_col", "segment"]).join(F.broadcast(overall), "label_col")
            .select("id", "label_col", "segment", "s", "position", "segment_size", "overall_mean"))


def cluster_summary(samples: DataFrame) -> DataFrame:
    """Size, mean, min and max silhouette per label column and cluster."""
    return samples.groupBy("label_col", "segment").agg(
        F.count(F.lit(1)).alias("size"), F.avg("s").alias("mean_s"), F.min("s").alias("min_s"),
        F.max("s").alias("max_s"))
