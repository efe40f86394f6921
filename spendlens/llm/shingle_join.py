"""Jaccard similarity join of documents on word shingles, by token-combination prefixes.

All shingles have one global order: those of crowded slots of a count table come
last, and otherwise hashes decide.  So lines and passages that many documents
share stay out of the prefixes.  If two sets are
similar enough, a prefix of either one in that order contains part of what they
share.  A rare shingle of a prefix is a signature by itself.  Frequent shingles
would draw too many documents together, so they are spread over classes and
only pairs of one class are signatures; the prefix is longer by one shingle per
class, which keeps the guarantee that similar documents share a signature:

    A document of n shingles has at most n - ceil(t n) shingles that a similar
    one lacks.  A prefix with one more than that, plus one per class, keeps
    either a shared rare shingle or two shared frequent ones of one class.

The number of classes grows with the size of the set, in bands of doubling
sizes, so that a document has a number of signatures in proportion to its size.

Near copies of one text form families around a centre.  A member is stored as
its difference from the centre, which is short, and the differences alone give
the exact similarity of any two members.  So a family is compared in blocks of
numpy work, whatever its size, and only documents of different families that
share a signature are compared as pairs.

Before any two sets are brought together, their counts per hash range must be
close enough: the sum of the differences can't exceed the number of shingles
that only one of them has.  This drops nearly all chance meetings and no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spendlens.llm.blocks import block_pairs, forest, groups
from spendlens.llm.components import connected_components
from spendlens.llm.tables import discard, only, read_table, staged
from spendlens.llm.words import mixed, row_chunks, shingle_hashes, text_bytes, word_hashes

SMALL = 40  # sets below this size use single shingles only
PER_CLASS = 40  # shingles of a set per class of frequent ones
SLOTS = 1 << 16  # of the count table that tells common shingles


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each document's distinct shingle hashes in ascending order, and 128 bits that identify the set."""
    node = TaskContext.get().partitionId() << 33
    for batch in batches:
        for start, stop in row_chunks(batch.column("text")):
            hashes, first = word_hashes(*text_bytes(batch.column("text").slice(start, stop - start)))
            sets = [np.unique(shingle_hashes(hashes[a:b], width)) for a, b in zip(first[:-1], first[1:], strict=True)]
            key = [(int(s.sum(dtype=np.uint64)), int(mixed(s + np.uint64(1)).sum(dtype=np.uint64))) for s in sets]
            sizes = np.array([len(s) for s in sets])
            ranges = [np.minimum(np.bincount(s >> np.uint64(56), minlength=256), 255).astype(np.uint8).tobytes() for s in sets]
            shingles = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(node, node + len(sets))), batch.column("doc_id").slice(start, stop - start), pa.array(sizes.astype(np.int64)),
                *(pa.array(np.array([k[i] for k in key], np.uint64).view(np.int64)) for i in (0, 1)), pa.array(ranges, pa.binary()), shingles,
            ], ["node", "doc_id", "n", "high", "low", "ranges", "shingles"])
            node += len(sets)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        counts += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64) % np.uint64(SLOTS), minlength=SLOTS)
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["slot", "count"])


def _common_slots(sets: DataFrame) -> np.ndarray:
    """Which of the ``SLOTS`` slots hold more than twice their share of all shingles."""
    counts = staged(sets.select("shingles").mapInArrow(_slot_counts, "slot long, count long").groupBy("slot").agg(F.sum("count").alias("count")), "slot_counts")
    rows = counts.toPandas()
    common = np.zeros(SLOTS, bool)
    common[rows["slot"][rows["count"] > 64 + 2 * rows["count"].sum() / SLOTS]] = True
    return common


def _prefixes(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first ``length`` shingles of each set, common ones last."""
    for batch in batches:
        taken = []
        for s, length in zip(batch.column("shingles"), batch.column("length").to_pylist(), strict=True):
            s = s.values.to_numpy()
            late = common[s.view(np.uint64) % np.uint64(SLOTS)]
            taken.append(np.concatenate([s[~late], s[late]])[:length])
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in taken])]).astype(np.int32)
        tokens = np.concatenate(taken) if taken else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("n"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens))], ["node", "n", "prefix"])


def _band(n: Column) -> Column:
    """0 for small sets, then one band per doubling of the size."""
    return F.when(n < SMALL, 0).otherwise(1 + F.floor(F.log2(n / SMALL))).cast("int")


def _classes(band: Column) -> Column:
    return F.floor(F.pow(2, band - 1) * SMALL / PER_CLASS).cast("int")


def _least_shared(n: Column, percent: int) -> Column:
    """The fewest shingles that a set of n shares with a similar one: ceil(percent n / 100)."""
    return F.floor((n * percent + 99) / 100)


def _signatures(sets: DataFrame, distinct: DataFrame, percent: int, frequent: int) -> DataFrame:
    """(sig, node) for every signature that at least two of the ``distinct`` sets have."""
    n = F.col("n")
    prefix = (n - _least_shared(n, percent) + 1 + F.when(n < SMALL, 0).otherwise(_classes(_band(n)))).cast("int")
    prefixes = staged(sets.select("node", "n", prefix.alias("length"), "shingles").mapInArrow(partial(_prefixes, common=_common_slots(sets)), "node long, n long, prefix array<long>")
                      .join(distinct.select("node"), "node", "left_semi"), "prefixes")
    tokens = prefixes.select("node", "n", F.explode("prefix").alias("token"))
    shared = tokens.groupBy("token").count().where("count > 1").select("token", (F.col("count") > frequent).alias("many"))
    shared = staged(tokens.join(shared, "token"), "shared_shingles")
    rare = shared.where(~F.col("many")).select(F.col("token").alias("sig"), "node")
    bands = F.explode(F.array_distinct(F.array(_band(n), _band(_least_shared(n, percent))))).alias("band")
    many = shared.where("many").select("node", "token", bands)
    single = many.where("band = 0").select(F.xxhash64("token", F.lit(0)).alias("sig"), "node")
    classed = many.where("band > 0").withColumn("class", F.pmod(F.xxhash64("token"), _classes(F.col("band"))))
    one, two = classed, classed.withColumnRenamed("token", "next")
    pairs = one.join(two, ["node", "band", "class"]).where("token < next").select(F.xxhash64("token", "next", "band").alias("sig"), "node")
    found = staged(rare.unionByName(single).unionByName(pairs), "signatures")
    discard(prefixes, shared)
    return found


@F.pandas_udf(LongType())
def _range_difference(one: pd.Series, two: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(b"".join(c), np.uint8).reshape(-1, 256).astype(np.int16) for c in (one, two))
    return pd.Series(np.abs(a - b).sum(axis=1, dtype=np.int64))


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose counts per hash range allow the similarity."""
    one, two = (sets.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("ranges").alias(f"r_{c}")) for c in "ab")
    apart = _range_difference("r_a", "r_b") * (100 + percent)
    return pairs.join(one, "a").join(two, "b").where(apart <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b")


def _nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets reach the similarity, by their exact intersection."""
    one = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    two = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    size = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.join(one, "a").join(two, "b").where(size * 100 >= (F.col("n_a") + F.col("n_b") - size) * percent).select("a", "b")


def _centres(sigs: DataFrame) -> DataFrame:
    """(node, centre): the document that is first in most of a node's signatures, followed for a few steps."""
    first = sigs.groupBy("sig").agg(F.min("node").alias("centre"))
    votes = sigs.join(first, "sig").groupBy("node", "centre").count()
    best = F.max_by("centre", F.col("count") * (1 << 20) - F.pmod(F.xxhash64("centre"), F.lit(1 << 20)))
    steps = staged(votes.groupBy("node").agg(best.alias("centre")), "centres")
    for _ in range(2):
        on = steps.select(F.col("node").alias("centre"), F.col("centre").alias("next"))
        further = staged(steps.join(on, "centre").select("node", F.col("next").alias("centre")), "centres")
        discard(steps)
        steps = further
    return steps


def _families(sigs: DataFrame, sets: DataFrame) -> DataFrame:
    """(family, node, n, diff) for documents that are at least half similar to their centre, and the centres."""
    centres = _centres(sigs)
    pairs = centres.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    pairs = staged(_possible(pairs, sets, 50), "family_pairs")
    discard(centres)
    near = staged(only(sets.select("node", "n", "shingles"), _nodes(pairs)), "family_sets")
    one, two = (near.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("shingles").alias(f"s_{c}")) for c in "ab")
    diff = F.concat(F.array_except("s_a", "s_b"), F.array_except("s_b", "s_a")).alias("diff")
    members = pairs.join(one, "a").join(two, "b").select(F.col("b").alias("family"), F.col("a").alias("node"), F.col("n_a").alias("n"), F.col("n_b"), diff)
    members = staged(members.where(F.size("diff") * 3 <= F.col("n") + F.col("n_b")), "members")
    discard(pairs, near)
    middle = members.select("family", F.col("family").alias("node"), F.col("n_b").alias("n"), F.array().cast("array<long>").alias("diff")).dropDuplicates(["family"])
    families = staged(members.drop("n_b").unionByName(middle), "families")
    discard(members)
    return families


def _family_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the members of each unit: |x & y| follows from the sizes and the shared part of both differences."""
    for group in groups(batches, ["family", "low", "high"]):
        if group.num_rows < 2:
            continue
        node, n, mine = (group.column(c).to_numpy(zero_copy_only=False) for c in ("node", "n", "block"))
        diff = group.column("diff")
        tokens, sizes = diff.flatten().to_numpy(zero_copy_only=False), np.diff(diff.offsets.to_numpy())
        order = np.argsort(tokens, kind="stable")
        owner, tokens = np.repeat(np.arange(len(n)), sizes)[order], tokens[order]
        cuts = np.flatnonzero(tokens[1:] != tokens[:-1]) + 1
        both = np.zeros((len(n), len(n)), np.int32)
        for a, b in zip(np.concatenate([[0], cuts]), np.concatenate([cuts, [len(tokens)]]), strict=True):
            if b - a > 1:
                both[np.ix_(owner[a:b], owner[a:b])] += 1
        total = n[:, None] + n[None, :]
        shared = (total - (sizes[:, None] + sizes[None, :] - 2 * both)) // 2
        near = np.triu(100 * shared >= percent * (total - shared), 1)
        if group.column("low")[0].as_py() != group.column("high")[0].as_py():
            near &= mine[:, None] != mine[None, :]
        i, j = np.nonzero(near)
        if kept := forest(node[i], node[j]):
            a, b = zip(*kept, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _other_pairs(sigs: DataFrame, sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different families that share a signature and whose sizes allow the similarity."""
    members = (sigs.join(sets.select("node", "n"), "node").join(families.groupBy("node").agg(F.min("family").alias("family")), "node", "left")
               .withColumn("family", F.coalesce("family", "node")))
    mixed_sigs = members.groupBy("sig").agg(F.min("family").alias("x"), F.max("family").alias("y")).where("x < y").select("sig")
    members = staged(members.join(mixed_sigs, "sig"), "open_signatures")
    one = members.select("sig", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("family").alias("f_a"))
    two = members.select("sig", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("family").alias("f_b"))
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    pairs = staged(one.join(two, "sig").where(F.col("a") < F.col("b")).where(F.col("f_a") != F.col("f_b")).where(fits).select("a", "b").distinct(), "pairs")
    discard(members)
    return pairs


def shingle_components(docs: DataFrame, width: int = 5, percent: int = 80, frequent: int = 64, block: int = 512) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of bytes other than space and the control characters 9 to
    13, with A-Z as a-z.  A text with fewer words than ``width`` has its whole
    sequence as its one shingle; a null or empty text has none and links with
    nothing.  Returns per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself
    included.  Repeated ids are separate rows; a null id names no component
    unless all its ids are null.  Other columns are ignored.
    """
    sets = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                  .mapInArrow(partial(_sets, width=width), "node long, doc_id long, n long, high long, low long, ranges binary, shingles array<long>"), "shingle_sets")
    distinct = staged(sets.where("n > 0").groupBy("high", "low").agg(F.min("node").alias("node"), F.min("doc_id").alias("low_id")), "distinct_sets")
    sigs = _signatures(sets.where("n > 0"), distinct, percent, frequent)
    families = _families(sigs, sets)
    inside = staged(block_pairs(families, "family", block).mapInArrow(partial(_family_links, percent=percent), "a long, b long"), "family_links")
    others = _other_pairs(sigs, sets, families, percent)
    discard(sigs, families)
    pairs = staged(_possible(others, sets, percent), "possible_pairs")
    candidates = staged(only(sets.select("node", "n", "shingles"), _nodes(pairs)), "candidate_sets")
    across = staged(_similar(pairs, candidates, percent), "other_links")
    discard(others, pairs, candidates)
    roots = connected_components(inside.union(across))
    discard(inside, across)
    placed = distinct.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    known = placed.join(placed.groupBy("root").agg(F.min("low_id").alias("component_id")), "root").select("high", "low", "component_id")
    full = sets.where("n > 0").select("doc_id", "n", "high", "low").join(known, ["high", "low"]).select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return full.unionByName(sets.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least 90 % of their three-word shingles, directly or through others?"""
    return shingle_components(read_table(spark, data_dir, "documents"), width=3, percent=90)
