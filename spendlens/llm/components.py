"""Connected components of a link table, entirely as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tables import discard, staged


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (``a`` long, ``b`` long) the ``root`` of its component.

    Each round moves every node onto the best node of its closed neighbourhood
    and rewrites the links accordingly, which keeps components apart and
    connected.  Even rounds take the smallest id as best, which folds stars at
    once; odd rounds take the smallest hash, which shortens any chain by a
    constant factor in expectation.  A hub is only ever summarised by an
    aggregate, never gathered.  Loops and repeated links are ignored; a link
    with a null end is ignored.  ``root`` is some node of the component.
    """
    links = staged(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots, turn = None, 0
    while turn == 0 or not links.isEmpty():
        def rank(c: str, t: int = turn):
            return F.xxhash64(F.col(c), F.lit(t)) if t % 2 else F.col(c)

        ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = ends.groupBy("a").agg(F.min_by("b", rank("b")).alias("b"))
        moves = staged(best.select(F.col("a").alias("old"), F.when(rank("b") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("new")), "moves")
        first = moves.select(F.col("old").alias("a"), F.col("new").alias("x"))
        second = moves.select(F.col("old").alias("b"), F.col("new").alias("y"))
        shorter = staged(links.join(first, "a").join(second, "b").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        discard(links)
        links = shorter
        if roots is None:
            roots = moves.select(F.col("old").alias("node"), F.col("new").alias("root"))
        else:
            roots = roots.join(moves, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))
        turn += 1
    return staged(roots, "roots")
