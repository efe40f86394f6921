"""Batched K-Means: many fits and restarts share every pass over the data.

Each fit is (k, seed, replicate) with ``n_init`` restarts.  All live restarts
advance together: their centroids are broadcast, every task assigns its rows
to the nearest centroid of every model with numpy on Arrow batches and emits
weighted sums, weights and cost per (model, cluster); one grouped sum
combines the tasks, and the driver - which only ever holds centroids and the
cells - computes the next centroids.  The number of Spark
jobs equals the number of Lloyd iterations, not the number of fits.

Bootstrap replicates are weights, not copies: replicate r gives each row its
Poisson(1) weight from the row's key (see ``agreement.with_weight_vector``).
Seeding follows k-means||: passes over all rows summarise the table by weighted
cells (see ``cells``), and each restart draws its centroids from the cells by
greedy k-means++.
"""

from __future__ import annotations

import math
import warnings
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.exprs import nearest_centre
from spendlens.operators.cells import column_matrix, summarise


@dataclass(frozen=True)
class FitSpec:
    """One K-Means fit: the best of ``n_init`` restarts for (k, seed, replicate).

    An ``exact`` fit goes on until no row changes its cluster; others end once
    their centroids hardly move, which is enough to compare fits.
    """

    k: int
    seed: int = 42
    replicate: int = 0
    n_init: int = 20
    exact: bool = field(default=True, compare=False)

    @property
    def name(self) -> str:
        return f"k{self.k}_s{self.seed}_r{self.replicate}"


@dataclass
class FittedModel:
    """Centroids numbered by size descending (ties by centroid), with sizes and inertia."""

    spec: FitSpec
    centroids: np.ndarray
    sizes: np.ndarray
    inertia: float
    n_iter: int
    restarts: list = field(default_factory=list)
    converged: bool = True


def points_frame(df: DataFrame, id_col: str, features: Sequence[str], weights: Column | None = None) -> DataFrame:
    """(id, x array<double>[, w array<int>]) input of the engine."""
    cols = [F.col(id_col).cast("long").alias("id"), F.array(*[F.col(c).cast("double") for c in features]).alias("x")]
    if weights is not None:
        cols.append(weights.alias("w"))
    return df.select(*cols)


def _kmeanspp(x: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator, restarts: int = 1) -> np.ndarray:
    """Greedy k-means++ seeding on weighted points (Arthur and Vassilvitskii 2007).

    Seeds ``restarts`` independent starts in lockstep; returns (restarts, k, d).
    """
    live = np.nonzero(w > 0)[0]
    x, w = x[live], w[live].astype(float)
    n = len(x)
    trials = 2 + int(math.log(k))
    rows = np.arange(restarts)
    first = rng.choice(n, size=restarts, p=w / w.sum())
    centres = np.empty((restarts, k, x.shape[1]))
    centres[:, 0] = x[first]
    closest = ((x[None, :, :] - x[first][:, None, :]) ** 2).sum(axis=2)
    pot = (w[None, :] * closest).sum(axis=1)
    xx = (x * x).sum(axis=1)
    for c in range(1, k):
        cum = np.cumsum(w[None, :] * closest, axis=1)
        draws = rng.random((restarts, trials)) * pot[:, None]
        cand = np.stack([np.searchsorted(cum[r], draws[r]) for r in rows]).clip(0, n - 1)
        flat = cand.ravel()
        dist = np.maximum(xx[flat][:, None] - 2.0 * (x[flat] @ x.T) + xx[None, :], 0.0)
        new = np.minimum(closest[:, None, :], dist.reshape(restarts, trials, n))
        pots = (w[None, None, :] * new).sum(axis=2)
        best = pots.argmin(axis=1)
        degenerate = pot <= 0
        pick = cand[rows, best]
        if degenerate.any():
            pick[degenerate] = rng.integers(n, size=int(degenerate.sum()))
        centres[:, c] = x[pick]
        closest = np.where(degenerate[:, None], closest, new[rows, best])
        pot = np.where(degenerate, pot, pots[rows, best])
    return centres


def _batch_arrays(batch: pa.RecordBatch, d: int, reps: int):
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, d)
    w = None
    if reps:
        w = batch.column("w").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, reps)
    return x, w


def _assign(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels and squared distances of rows to each model's nearest centroid: (M, n)."""
    m, k, d = centres.shape
    flat = centres.transpose(1, 0, 2).reshape(k * m, d)
    d2 = flat @ (-2.0 * x.T)
    d2 += (flat * flat).sum(axis=1)[:, None]
    d2 = d2.reshape(k, m, len(x))
    least, lab = d2[0], np.zeros((m, len(x)), dtype=np.int32)
    for c in range(1, k):
        np.copyto(lab, c, where=d2[c] < least)
        np.minimum(least, d2[c], out=least)
    return lab, np.maximum(least + (x * x).sum(axis=1), 0.0)


def _add_up(x: np.ndarray, w: np.ndarray, reps: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted coordinate sums and size of each model's clusters, (M, k, d + 1), and cost of each model, (M,).

    Model i weighs the rows by column ``reps[i]`` of ``w``.  A product of matrices tells how much nearer each
    row is to a centroid than to the model's first, and another adds up the rows of all models with the same
    weights; the first clusters get what is left.  The cost follows from the sums.
    """
    m, k, d = centres.shape
    order = np.argsort(reps, kind="stable")
    columns, first, group = np.unique(reps[order], return_index=True, return_inverse=True)
    spans = [slice(s * (k - 1), e * (k - 1)) for s, e in zip(first, [*first[1:], m])]
    lifted = np.concatenate([-2.0 * centres, (centres * centres).sum(axis=2, keepdims=True)], axis=2)[order]
    against_first = (lifted[:, 1:] - lifted[:, :1]).reshape(-1, d + 1)
    step = max(64, min(4096, 200_000 // max(1, len(against_first))))  # small enough for the processor's cache
    room, found = np.empty(len(against_first) * step), np.empty((len(against_first), d + 2))
    later, whole = np.zeros_like(found), np.zeros((len(columns), d + 2))
    for s in range(0, len(x), step):
        xs = x[s:s + step]
        n = len(xs)
        rows = np.column_stack([xs, np.ones(n), (xs * xs).sum(axis=1)])
        flat = np.matmul(against_first, rows[:, :-1].T, out=room[:len(against_first) * n].reshape(-1, n))
        member = flat.reshape(m, k - 1, n)
        nearer, least, taken = [], 0.0, False
        for c in range(k - 1):
            nearer.append(member[:, c] < least)
            if c < k - 2:
                least = np.minimum(member[:, c], least)
        for c in reversed(range(k - 1)):  # a row is in the last cluster that is nearer than all before it
            member[:, c] = nearer[c] > taken
            taken = nearer[c] | taken
        weighed = rows * w[s:s + step].T[columns][:, :, None]
        for span, own in zip(spans, weighed):
            np.matmul(flat[span], own, out=found[span])
        later += found
        whole += weighed.sum(axis=1)
    total, later = np.empty((m, k, d + 2)), later.reshape(m, k - 1, d + 2)
    total[order] = np.concatenate([(whole[group] - later.sum(axis=1))[:, None], later], axis=1)
    cost = total[:, :, -1] - 2.0 * (total[:, :, :d] * centres).sum(axis=2) + total[:, :, d] * (centres * centres).sum(axis=2)
    return total[:, :, :-1], np.maximum(cost.sum(axis=1), 0.0)


def _lloyd_fn(bc, d: int, reps: int):
    def run(batches):
        payload = bc.value
        acc = {k: [np.zeros((len(ids), k, d + 1)), np.zeros(len(ids))] for k, (ids, _, _) in payload.items()}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, w = _batch_arrays(batch, d, reps)
            w = np.ones((len(x), 1)) if w is None else np.column_stack([np.ones(len(x)), w])
            for k, (_, rep_idx, centres) in payload.items():
                for have, more in zip(acc[k], _add_up(x, w, rep_idx, centres)):
                    have += more
        for k, (ids, _, _) in payload.items():
            total, cost = acc[k][0].reshape(-1, d + 1), np.zeros(len(ids) * k)
            cost[::k] = acc[k][1]
            cols = {"model": np.repeat(np.asarray(ids, dtype=np.int32), k),
                    "cluster": np.tile(np.arange(k, dtype=np.int32), len(ids)),
                    "wsum": total[:, d], "cost": cost}
            for j in range(d):
                cols[f"s{j}"] = total[:, j]
            yield pa.RecordBatch.from_pydict(cols)
    return run


def _pass_schema(d: int) -> T.StructType:
    fields = [T.StructField("model", T.IntegerType()), T.StructField("cluster", T.IntegerType()),
              T.StructField("wsum", T.DoubleType()), T.StructField("cost", T.DoubleType())]
    return T.StructType(fields + [T.StructField(f"s{j}", T.DoubleType()) for j in range(d)])


SEED_CELLS = 4_096


def _one_pass(points: DataFrame, models: dict, d: int, reps: int):
    """One Lloyd pass for the given models: {model: (wsum (k,), cost (k,), sums (k, d))}."""
    by_k = defaultdict(list)
    for mid, (k, rep, c) in models.items():
        by_k[k].append((mid, rep, c))
    payload = {k: (np.array([m for m, _, _ in v]), np.array([r for _, r, _ in v]), np.stack([c for _, _, c in v]))
               for k, v in by_k.items()}
    reps = reps if any(rep for _, rep, _ in models.values()) else 0
    points = points.select("x", *(["w"] if reps else []))
    sc = points.sparkSession.sparkContext
    bc = sc.broadcast(payload)
    try:
        partial = points.mapInArrow(_lloyd_fn(bc, d, reps), _pass_schema(d))
        table = partial.groupBy("model", "cluster").agg(
            F.sum("wsum").alias("wsum"), F.sum("cost").alias("cost"),
            *[F.sum(f"s{j}").alias(f"s{j}") for j in range(d)]).toArrow()
    finally:
        bc.unpersist()
    out = {mid: (np.zeros(k), np.zeros(k), np.zeros((k, d))) for mid, (k, _, _) in models.items()}
    model = table.column("model").to_numpy()
    cluster = table.column("cluster").to_numpy()
    wsums = table.column("wsum").to_numpy()
    costs = table.column("cost").to_numpy()
    sums_all = np.stack([table.column(f"s{j}").to_numpy() for j in range(d)], axis=1) if len(model) else None
    for i in range(len(model)):
        wsum, cost, sums = out[int(model[i])]
        c = int(cluster[i])
        wsum[c] += wsums[i]
        cost[c] += costs[i]
        sums[c] += sums_all[i]
    return out


def _relocate_empty(centres, wsum, sample_x, sample_w):
    """Move empty clusters to the cells furthest from their nearest centroid."""
    live = sample_w > 0
    xs = sample_x[live]
    for c in np.nonzero(wsum <= 0)[0]:
        if len(xs) == 0:
            break
        d2 = ((xs[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        centres[c] = xs[int(np.argmax(d2))]
    return centres


def _renumber(centres: np.ndarray, sizes: np.ndarray):
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], tuple(centres[i])))
    return centres[order], sizes[order]


def _refine_group(group: tuple[np.ndarray, np.ndarray], bc, max_iter: int, tol: float) -> np.ndarray:
    """Batched Lloyd iterations on the cells for models of one K, given their replicates and centroids; returns their centroids."""
    (reps, centres), (sx, sw_all) = group, bc.value
    active = np.arange(len(centres))
    for _ in range(max_iter):
        if active.size == 0:
            break
        old = centres[active]
        total, _ = _add_up(sx, sw_all, reps[active], old)
        size = total[:, :, -1:]
        new = np.where(size > 0, total[:, :, :-1] / np.where(size > 0, size, 1.0), old)
        centres[active] = new
        active = active[((new - old) ** 2).sum(axis=(1, 2)) > tol]
    return centres


def _refine_on_cells(context: SparkContext, models: dict, sx: np.ndarray, sw_all: np.ndarray, max_iter: int, tol: float) -> None:
    """Batched Lloyd iterations on the weighted cells, in place; each task takes some models of one K.

    Starting the full-data passes from centroids that are already near a
    fixed point of the cells cuts the number of these passes.
    """
    by_k = defaultdict(list)
    for mid, (k, _, _) in models.items():
        by_k[k].append(mid)
    groups = [mids[i:i + 64] for mids in by_k.values() for i in range(0, len(mids), 64)]
    tasks = [(np.array([models[m][1] for m in mids]), np.stack([models[m][2] for m in mids])) for mids in groups]
    bc = context.broadcast((sx, sw_all))
    found = context.parallelize(tasks, len(tasks)).map(partial(_refine_group, bc=bc, max_iter=max_iter, tol=tol)).collect()
    bc.unpersist()
    for mids, centres in zip(groups, found):
        for m, c in zip(mids, centres):
            models[m] = (*models[m][:2], c)


def _lloyd(points, models, live, cost, iters, d, reps, sx, sw_all, max_iter, tol, norm, max_passes=None):
    """Advance the ``live`` models together until each one's centre shift is within ``tol``; return those that did not get there."""
    passes, unfinished = 0, set()
    while live and (max_passes is None or passes < max_passes):
        passes += 1
        res = _one_pass(points, live, d, reps)
        nxt = {}
        for m, (k, rep, c) in live.items():
            wsum, mcost, sums = res[m]
            new = c.copy()
            nz = wsum > 0
            new[nz] = sums[nz] / wsum[nz][:, None]
            if (~nz).any():
                new = _relocate_empty(new, wsum, sx, sw_all[:, rep])
            cost[m] = float(mcost.sum())
            iters[m] += 1
            step = new - c
            shift = float((step * step).sum()) if norm == "sum" else float(np.abs(step).max())
            models[m] = (k, rep, new)
            if shift > tol or (~nz).any():
                if iters[m] < max_iter:
                    nxt[m] = (k, rep, new)
                else:
                    unfinished.add(m)
        live = nxt
    return unfinished | set(live)


def fit_kmeans(points: DataFrame, specs: Sequence[FitSpec], d: int, replicates: int = 0,
               max_iter: int = 300, tol: float = 1e-10, cells: int = SEED_CELLS,
               loose_tol: float = 1e-4, refine_iter: int = 30, ranking_passes: int = 6) -> dict[str, FittedModel]:
    """Fit every spec's restarts together; return the best restart per spec.

    ``points`` must hold (id, x[, w]) and should be persisted or
    checkpointed by the caller, since every iteration scans it.  ``cells``
    bounds the summary from which restarts are seeded.  A fit that still moves
    after ``max_iter`` passes is returned with ``converged`` false and a warning.
    """
    summary = summarise(points, d, max([cells, *(sp.k for sp in specs)]), replicates)
    sx, sw_all = summary.points, summary.weights
    models, owner = {}, {}
    mid = 0
    for s_idx, spec in enumerate(specs):
        rng = np.random.default_rng([spec.seed, spec.replicate, spec.k])
        starts = _kmeanspp(sx, sw_all[:, spec.replicate], spec.k, rng, spec.n_init)
        for r in range(spec.n_init):
            models[mid] = (spec.k, spec.replicate, starts[r])
            owner[mid] = (s_idx, r)
            mid += 1
    cost = {m: math.inf for m in models}
    iters = {m: 0 for m in models}
    # Phase 1 ranks the restarts: each runs (first on the cells, then on all
    # rows, for at most ``ranking_passes`` passes) until its centre shift is
    # small relative to the data's spread; Lloyd's cost never rises, so a
    # restart stopped early is ranked by an upper bound of its final cost.
    # Phase 2 takes each fit's best restart on to that point, and that of an
    # exact fit to a fixed point, where every row is nearest to the mean of its
    # own cluster.
    rows = sw_all[:, :1]
    loose = loose_tol * float((rows * (sx - (rows * sx).sum(axis=0) / rows.sum()) ** 2).sum(axis=0).mean() / rows.sum()) if len(sx) else 0.0
    _refine_on_cells(points.sparkSession.sparkContext, models, sx, sw_all, refine_iter, loose)
    moving = _lloyd(points, models, dict(models), cost, iters, d, replicates, sx, sw_all, max_iter, loose, "sum", ranking_passes)
    best: dict[int, int] = {}
    for m, (s_idx, _) in owner.items():
        if s_idx not in best or cost[m] < cost[best[s_idx]]:
            best[s_idx] = m
    settled = set(best.values()) - moving
    moving = _lloyd(points, models, {m: models[m] for m in best.values() if m not in settled and not specs[owner[m][0]].exact}, cost, iters, d, replicates, sx, sw_all, max_iter, loose, "sum")
    moving |= _lloyd(points, models, {m: models[m] for m in best.values() if specs[owner[m][0]].exact}, cost, iters, d, replicates, sx, sw_all, max_iter, tol, "max")
    if moving:
        warnings.warn(f"{len(moving)} K-Means fits still move after {max_iter} passes", stacklevel=2)
    final = _one_pass(points, {m: models[m] for m in best.values()}, d, replicates)
    out = {}
    for s_idx, m in best.items():
        wsum, mcost, _ = final[m]
        centres, sizes = _renumber(models[m][2], wsum)
        spec = specs[s_idx]
        out[spec.name] = FittedModel(spec, centres, sizes, float(mcost.sum()), iters[m],
                                     [cost[x] for x, (si, _) in owner.items() if si == s_idx], m not in moving)
    return out


def predict_column(features: Sequence[str], centroids: np.ndarray) -> Column:
    """struct(d2, cluster) of the nearest centroid as a JVM expression (ties to the lower cluster)."""
    return nearest_centre([F.col(c).cast("double") for c in features], [list(map(float, c)) for c in centroids])


def _nearest_fn(bc, d: int):
    def run(batches):
        centres = bc.value
        cc = (centres * centres).sum(axis=1)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, d)
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            lab = np.empty(len(x), dtype=np.int32)
            dist = np.empty(len(x))
            for s in range(0, len(x), 2048):
                xs = x[s:s + 2048]
                d2 = np.maximum((xs * xs).sum(axis=1)[:, None] - 2.0 * xs @ centres.T + cc[None, :], 0.0)
                lab[s:s + 2048] = d2.argmin(axis=1)
                dist[s:s + 2048] = d2[np.arange(len(xs)), lab[s:s + 2048]]
            yield pa.RecordBatch.from_pydict({"id": ids, "cluster": lab, "d2": dist})
    return run


def nearest_rows(points: DataFrame, centroids: np.ndarray, d: int) -> DataFrame:
    """(id, cluster, d2) of the nearest centroid for (id, x) rows, with numpy on Arrow batches.

    The expression form (``predict_column``) keeps narrow inputs inside
    generated code; this form suits wide vectors or many centroids, where one
    expression per centroid and dimension would be very large.  Ties go to
    the lower cluster.
    """
    bc = points.sparkSession.sparkContext.broadcast(np.asarray(centroids, dtype=float))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("cluster", T.IntegerType()),
                           T.StructField("d2", T.DoubleType())])
    return points.select("id", "x").mapInArrow(_nearest_fn(bc, d), schema)


def _label_fn(batches: Iterator[pa.RecordBatch], models: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Replace the points of a task's rows by the number of each model's nearest centroid; ties go to the lower cluster."""
    d = next(iter(models.values())).shape[1]
    for batch in batches:
        x = column_matrix(batch, "_x", d).T
        labels = []
        for centres in models.values():
            least, label = np.full(x.shape[1], np.inf), np.zeros(x.shape[1], np.int32)
            for c, centre in enumerate(centres):
                distance = sum((v - at) ** 2 for v, at in zip(x, centre))
                label[distance < least] = c
                least = np.fmin(distance, least)
            labels.append(pa.array(label))
        kept = [name for name in batch.schema.names if name != "_x"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *labels], [*kept, *models])


def label_rows(df: DataFrame, id_col: str, features: Sequence[str], models: dict[str, np.ndarray],
               keep: Sequence[str] = ()) -> DataFrame:
    """Key, kept columns and one label column per model (nearest centroid)."""
    kept = df.select(id_col, *keep)
    points = df.select(id_col, *keep, F.array(*[F.col(c).cast("double") for c in features]).alias("_x"))
    schema = T.StructType([*kept.schema.fields, *(T.StructField(name, T.IntegerType()) for name in models)])
    return points.mapInArrow(partial(_label_fn, models={name: np.asarray(c, dtype=float) for name, c in models.items()}), schema)


def centroid_frame(spark, fitted: dict[str, FittedModel], features: Sequence[str]) -> DataFrame:
    """Stored centroids: (k, seed, replicate, cluster, centroid, size, inertia, n_iter, converged)."""
    rows = []
    for m in fitted.values():
        for c, (centre, size) in enumerate(zip(m.centroids, m.sizes)):
            rows.append((m.spec.k, m.spec.seed, m.spec.replicate, c, [float(v) for v in centre], float(size),
                         m.inertia, m.n_iter, m.converged))
    return spark.createDataFrame(
        rows, "k int, seed int, replicate int, cluster int, centroid array<double>, size double, "
              "inertia double, n_iter int, converged boolean")


def _pair_fn(bc, d: int, reps: int):
    """Per task: contingency counts between model pairs, optionally on out-of-bag rows only."""
    def run(batches):
        models, pairs = bc.value
        names = list(models)
        acc = defaultdict(float)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, w = _batch_arrays(batch, d, reps)
            labels = {name: _assign(x, models[name][None, :, :])[0][0] for name in names}
            for pid, a, b, rep in pairs:
                mask = np.ones(len(x), dtype=bool) if rep == 0 else (w[:, rep - 1] == 0)
                la, lb = labels[a][mask], labels[b][mask]
                if la.size == 0:
                    continue
                kb = models[b].shape[0]
                counts = np.bincount(la * kb + lb)
                for code in np.nonzero(counts)[0]:
                    acc[(pid, int(code // kb), int(code % kb))] += counts[code]
        if acc:
            keys = list(acc)
            yield pa.RecordBatch.from_pydict({
                "pair": np.array([k[0] for k in keys], dtype=np.int32),
                "la": np.array([k[1] for k in keys], dtype=np.int32),
                "lb": np.array([k[2] for k in keys], dtype=np.int32),
                "n": np.array([acc[k] for k in keys], dtype=np.int64)})
    return run


def pair_contingency(points: DataFrame, models: dict[str, np.ndarray], pairs: Sequence[tuple[int, str, str, int]],
                     d: int, replicates: int = 0) -> DataFrame:
    """(pair, la, lb, n) label contingency for each (pair id, model a, model b, replicate).

    Replicate 0 compares on all rows; r > 0 only on rows out of bag in r.
    Counts are combined inside each task, so only cells reach the shuffle.
    """
    sc = points.sparkSession.sparkContext
    bc = sc.broadcast(({k: np.asarray(v, dtype=float) for k, v in models.items()}, list(pairs)))
    schema = T.StructType([T.StructField("pair", T.IntegerType()), T.StructField("la", T.IntegerType()),
                           T.StructField("lb", T.IntegerType()), T.StructField("n", T.LongType())])
    partial = points.mapInArrow(_pair_fn(bc, d, replicates), schema)
    return partial.groupBy("pair", "la", "lb").agg(F.sum("n").alias("n"))
