"""Near-duplicate embeddings by random-hyperplane sign hashing.

Every distinct vector gets one code of sign bits per hash table.  Vectors that
share a code in any table are compared by exact cosine in double precision, and
linked from the threshold on.  Large buckets are split into blocks, and each
pair of blocks is one unit of work, so no task holds a whole hot bucket.  A task
returns link counts per vector and a spanning forest of the links it found,
never the pairs themselves.  Equal vectors are joined up front and counted by
their number, so a group of copies costs one vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.blocks import block_pairs, forest, groups
from spendlens.llm.components import connected_components
from spendlens.llm.tables import read_table, staged


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows; vectors become bytes of doubles or floats, or null if they can't be compared."""
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        ids, vectors = batch.column(0), batch.column(1)
        out = []
        kind = np.float32 if pa.types.is_float32(vectors.type.value_type) else np.float64
        for v in vectors:
            v = None if not v.is_valid or v.values.null_count or not len(v.values) else v.values.to_numpy(zero_copy_only=False).astype(kind) + kind(0)
            out.append(v.tobytes() if v is not None and np.isfinite(v).all() and v.any() else None)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + len(ids))), ids.cast(pa.int64()), pa.array(out, pa.binary())], ["node", "vec_id", "vec"])
        row += len(ids)


def _matrix(vectors: list[bytes], kind: type) -> np.ndarray:
    """Vectors of one length as unit rows in double precision (scaled first, so that no square over- or underflows)."""
    m = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    m /= np.abs(m).max(axis=1, keepdims=True)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _codes(unit: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """One integer of ``bits`` signs per row and table."""
    planes = np.random.default_rng([seed, unit.shape[1]]).standard_normal((unit.shape[1], tables * bits))
    signs = (unit @ planes > 0).reshape(len(unit), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _bucketed(batches: Iterator[pa.RecordBatch], kind: type, tables: int, bits: int, seed: int) -> Iterator[pa.RecordBatch]:
    """One row per vector and table; vectors of other lengths never share a bucket."""
    for batch in batches:
        vectors = batch.column("vec").to_pylist()
        sizes = np.array([len(v) for v in vectors], np.int64)
        for size in np.unique(sizes):
            for rows in np.array_split(at := np.flatnonzero(sizes == size), -(-len(at) // 500)):
                codes = _codes(_matrix([vectors[i] for i in rows], kind), tables, bits, seed)
                bucket = ((size << 40) ^ (np.arange(tables, dtype=np.int64) << bits)) + codes
                taken = pa.array(np.repeat(rows, tables))
                yield pa.RecordBatch.from_arrays([pa.array(bucket.ravel()), *(batch.column(c).take(taken) for c in ("node", "copies", "vec"))], ["bucket", "node", "copies", "vec"])


def _meet(codes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs of rows share a code in some table."""
    met = np.zeros(len(i), bool)
    for table in codes.T:
        met |= table[i] == table[j]
    return met


def _linked(batches: Iterator[pa.RecordBatch], kind: type, cosine: float, tables: int, bits: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each unit of work; rows (a, b, 0) are links, rows (a, null, n) add n to a's link count."""
    counts: dict[int, int] = {}
    for group in groups(batches, ["bucket", "low", "high"]):
        if group.num_rows < 2:
            continue
        unit = _matrix(group.column("vec").to_pylist(), kind)
        node, copies, mine = (group.column(c).to_numpy(zero_copy_only=False) for c in ("node", "copies", "block"))
        low, high, bucket = (group.column(c)[0].as_py() for c in ("low", "high", "bucket"))
        near = np.triu(unit @ unit.T >= cosine, 1)
        if low != high:
            near &= mine[:, None] != mine[None, :]
        i, j = np.nonzero(near)
        if not len(i):
            continue
        table = (bucket ^ (group.column("vec")[0].as_buffer().size << 40)) >> bits
        rows, at = np.unique(np.concatenate([i, j]), return_inverse=True)
        codes = _codes(unit[rows], tables, bits, seed)[:, :table]
        first = ~_meet(codes, at[:len(i)], at[len(i):])
        i, j = i[first], j[first]  # a pair counts in the first table where it meets
        more = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        for k in np.flatnonzero(more):
            counts[int(node[k])] = counts.get(int(node[k]), 0) + int(more[k])
        if kept := forest(node[i], node[j]):
            a, b = zip(*kept, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([0] * len(a), pa.int64())], ["a", "b", "n"])
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.nulls(len(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], ["a", "b", "n"])


def near_vectors(vectors: DataFrame, cosine: float = 0.9, tables: int = 40, bits: int = 12, block: int = 1024, seed: int = 7) -> DataFrame:
    """Link counts and components of ``vectors`` (``vec_id`` long, ``embedding`` array of float or double).

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest ``vec_id`` reachable by links, itself
    included) and ``kept`` (it is that smallest one).  With the default codes a
    pair at exactly the threshold of 0.9 is found with probability 0.998, a
    pair at 0.95 all but surely; a pair below the threshold is never linked.
    Null, empty and zero vectors, and vectors with null or non-finite parts,
    link with nothing; so do vectors of different lengths.  Equal vectors are
    linked.  Repeated ids are separate rows; a null id stays null and never
    names a component unless all its ids are null.  Other columns are ignored.
    """
    kind = np.float32 if dict(vectors.dtypes)["embedding"] == "array<float>" else np.float64
    rows = staged(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(_packed, "node long, vec_id long, vec binary"), "vectors")
    nodes = staged(rows.where("vec is not null").groupBy("vec").agg(F.min("node").alias("node"), F.min("vec_id").alias("low_id"), F.count("*").alias("copies")), "distinct_vectors")
    hashed = nodes.select("node", "copies", "vec").mapInArrow(partial(_bucketed, kind=kind, tables=tables, bits=bits, seed=seed), "bucket long, node long, copies long, vec binary")
    found = staged(block_pairs(hashed, "bucket", block).mapInArrow(partial(_linked, kind=kind, cosine=cosine, tables=tables, bits=bits, seed=seed), "a long, b long, n long"), "vector_links")
    degree = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    roots = connected_components(found.where("b is not null").select("a", "b"))
    placed = nodes.select("node", "low_id", "copies", "vec").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = placed.groupBy("root").agg(F.min("low_id").alias("component_id"))
    known = placed.join(lowest, "root").join(degree, "node", "left").select("vec", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    alone = F.col("vec").isNull()
    return (rows.where(~alone).join(known, "vec").select("vec_id", "n_links", "component_id")
            .unionByName(rows.where(alone).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings repeat others at a cosine of 0.9 or more, and which one of each group stays?"""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
