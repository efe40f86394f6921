"""Customer-by-category spend derived from order line tables.

Line prices are summed per customer and part type; the result has the shape
of an account snapshot (a key, two context columns and six spend columns) so
every segmentation operator can read it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.exprs import bounded_broadcast

PART_TYPES = ("ECONOMY", "LARGE", "MEDIUM", "PROMO", "SMALL", "STANDARD")


def cents(price) -> F.Column:
    """Round a price to whole cents, half away from zero, as an integer."""
    return F.round(price * F.lit(100), 0).cast("long")


def spend_by_part_type(lineitem: DataFrame, orders: DataFrame, part: DataFrame, customer: DataFrame,
                       nation: DataFrame, region: DataFrame,
                       part_types: Sequence[str] = PART_TYPES) -> DataFrame:
    """One row per customer: id, channel, region and one spend column per part type.

    Lines count when their order and part exist; other part types are left
    out; customers with no such lines get 0.  Sums are in integer cents and
    divided by 100 at the end.
    """
    parts = (part.filter(F.col("p_type").isin(list(part_types)))
             .select("p_partkey", "p_type"))
    lines = (lineitem.filter(F.col("l_extendedprice").isNotNull())
             .select("l_orderkey", "l_partkey", cents(F.col("l_extendedprice")).alias("cents")))
    typed = lines.join(parts, lines.l_partkey == parts.p_partkey, "inner")
    by_order = typed.groupBy("l_orderkey", "p_type").agg(F.sum("cents").alias("cents"))
    owned = by_order.join(orders.select("o_orderkey", "o_custkey"),
                          by_order.l_orderkey == F.col("o_orderkey"), "inner")
    spend = (owned.groupBy("o_custkey")
             .pivot("p_type", list(part_types))
             .agg(F.sum("cents")))
    geo = (bounded_broadcast(nation.select("n_nationkey", "n_regionkey"), 10_000)
           .join(bounded_broadcast(region.select("r_regionkey", "r_name"), 10_000),
                 F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    cust = (customer.select("c_custkey", "c_mktsegment", "c_nationkey")
            .join(geo, F.col("c_nationkey") == F.col("n_nationkey"), "left"))
    out = cust.join(spend, cust.c_custkey == spend.o_custkey, "left")
    cols = [F.col("c_custkey").alias("id"), F.col("c_mktsegment").alias("channel"),
            F.col("r_name").alias("region")]
    cols += [(F.coalesce(F.col(t), F.lit(0)).cast("decimal(38,0)") / F.lit(100)).cast("double").alias(t.lower())
             for t in part_types]
    return out.select(*cols)
