"""Who the customers are: one row for each, who left, and what each could still buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.sources.accounts import accounts, category_labels, distinct_accounts, prior_labels, read_table, valid_accounts
from spendlens.sources.invoices import year_bounds
from spendlens.storage import materialize, scratch_path

IDENTITY = ["channel", "region", *SPEND_FEATURES]


def duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which accounts are the same customer under another number?

    Accounts are one customer when channel, region and all spend values agree,
    missing ones included.  The lowest account number stands for the customer,
    so it stays the same when later exports repeat rows.  The snapshot with one
    row per customer is written to ``out_dir``.
    """
    snapshot = materialize(distinct_accounts(accounts(spark, data_dir)))
    customers = snapshot.groupBy(*IDENTITY).agg(F.min("account_id").alias("customer_id"), F.count(F.lit(1)).alias("n_accounts"))
    customers = materialize(customers)
    customers.select(F.col("customer_id").alias("account_id"), *IDENTITY).write.parquet(f"{out_dir or scratch_path(spark, 'duplicate_customers')}/customers")
    # A customer with one account needs no look-up.
    repeated = customers.where("n_accounts > 1").select("customer_id", "n_accounts", *[F.col(c).alias(f"_{c}") for c in IDENTITY])
    same = F.lit(True)
    for c in IDENTITY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    found = snapshot.join(repeated, same, "left")
    return found.select("account_id", F.coalesce("customer_id", "account_id").alias("customer_id"), F.coalesce("n_accounts", F.lit(1)).alias("n_accounts"))


def segment_retention(spark: SparkSession, data_dir: str, scheme: str = "k2", year: int = 2025, out_dir: str | None = None) -> DataFrame:
    """How many of last year's customers in each segment still buy, and how much spend did the others take with them?

    An account is retained if any line of the year has a positive amount.  The
    lapsed accounts are written to ``out_dir`` with segment and last year's spend.
    """
    start, end = year_bounds(year)
    buying = read_table(spark, data_dir, "invoice_lines").where((F.col("invoiced_at") >= start) & (F.col("invoiced_at") < end) & (F.col("amount_cents") > 0))
    buying = buying.select("account_id").distinct().withColumn("retained", F.lit(True))
    spend = sum((F.coalesce(F.col(c), F.lit(0)) for c in SPEND_FEATURES), F.lit(0))
    last_year = distinct_accounts(accounts(spark, data_dir)).select("account_id", spend.alias("prior_spend"))
    known = prior_labels(spark, data_dir, scheme).select("account_id", "segment")
    known = materialize(known.join(last_year, "account_id", "left").join(buying, "account_id", "left").fillna({"prior_spend": 0, "retained": False}))
    known.where("not retained").select("account_id", "segment", "prior_spend").write.parquet(f"{out_dir or scratch_path(spark, 'segment_retention')}/lapsed")
    counted = known.groupBy("segment").agg(F.count(F.lit(1)).alias("n_accounts"), F.count_if("retained").alias("n_retained"), F.sum("prior_spend").alias("prior_spend"),
                                           F.sum(F.when(F.col("retained"), 0).otherwise(F.col("prior_spend"))).alias("lapsed_spend"))
    return counted.select("segment", "n_accounts", "n_retained", (100.0 * F.col("n_retained") / F.col("n_accounts")).alias("retained_pct"), "prior_spend", "lapsed_spend")


def cross_sell_targets(spark: SparkSession, data_dir: str, scheme: str = "k2") -> DataFrame:
    """Which category does each account buy least of compared with its segment, and how much is missing?

    An account is expected to split its own total as its segment does.  Gaps
    are compared as exact fractions, ties go to the category listed first.
    """
    order = [(position, column, label) for position, column, label in category_labels(spark, data_dir)]
    total = sum((F.col(c).cast("decimal(38,0)") for c in SPEND_FEATURES), F.lit(0))
    known = valid_accounts(accounts(spark, data_dir)).join(prior_labels(spark, data_dir, scheme).select("account_id", "segment"), "account_id")
    known = materialize(known.select("account_id", "segment", *SPEND_FEATURES, total.cast("decimal(18,0)").alias("total")).where("total > 0"))
    sums = known.groupBy("segment").agg(*[F.sum(F.col(c).cast("decimal(18,0)")).cast("decimal(20,0)").alias(f"all_{c}") for c in SPEND_FEATURES], F.sum("total").cast("decimal(20,0)").alias("all"))
    each = []
    for position, column, label in order:
        # The gap times the segment's total is a whole number, so no comparison is rounded.
        scaled = F.col("total") * F.col(f"all_{column}") - F.col(column).cast("decimal(18,0)") * F.col("all")
        each.append(F.struct(scaled.cast("decimal(38,0)").alias("gap"), F.lit(-position).alias("first"), F.lit(label).alias("category"), F.col(column).alias("spend"), F.col(f"all_{column}").alias("share")))
    best = known.join(F.broadcast(sums), "segment").select("account_id", "segment", "total", "all", F.array_max(F.array(*each)).alias("best"))
    expected = F.expr("(2 * total * best.share + all) div (2 * all)")
    return best.select("account_id", "segment", "best.category", "best.spend", expected.alias("expected_spend"), (expected - F.col("best.spend")).alias("gap"))


DUPLICATE_CUSTOMERS_SQL = f"""
WITH snapshot AS (SELECT DISTINCT * FROM wholesale_accounts)
SELECT account_id, min(account_id) OVER w AS customer_id, count(*) OVER w AS n_accounts FROM snapshot WINDOW w AS (PARTITION BY {", ".join(IDENTITY)})
"""

SEGMENT_RETENTION_SQL = f"""
WITH buying AS (SELECT DISTINCT account_id FROM invoice_lines WHERE amount_cents > 0
    AND invoiced_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND invoiced_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
known AS (SELECT p.segment, b.account_id IS NOT NULL AS retained, coalesce({" + ".join(f"coalesce(a.{c}, 0)" for c in SPEND_FEATURES)}, 0) AS spend
  FROM prior_segments p LEFT JOIN buying b USING (account_id) LEFT JOIN (SELECT DISTINCT * FROM wholesale_accounts) a USING (account_id) WHERE p.scheme = 'k2')
SELECT segment, count(*) AS n_accounts, count(*) FILTER (retained) AS n_retained, 100.0 * n_retained / n_accounts AS retained_pct,
  sum(spend) AS prior_spend, coalesce(sum(spend) FILTER (NOT retained), 0) AS lapsed_spend FROM known GROUP BY segment
"""

CROSS_SELL_TARGETS_SQL = f"""
WITH known AS (SELECT a.*, segment, ({" + ".join(SPEND_FEATURES)})::HUGEINT AS total FROM (SELECT DISTINCT * FROM wholesale_accounts) a
  JOIN prior_segments p ON p.account_id = a.account_id AND p.scheme = 'k2' WHERE {" AND ".join(f"{c} >= 0" for c in SPEND_FEATURES)} AND total > 0),
long AS (UNPIVOT known ON {", ".join(SPEND_FEATURES)} INTO NAME column_name VALUE spend),
sums AS (SELECT segment, column_name, sum(spend)::HUGEINT AS share FROM long GROUP BY ALL),
shares AS (SELECT *, (sum(share) OVER (PARTITION BY segment))::HUGEINT AS whole FROM sums),
gaps AS (SELECT l.*, c.label AS category, (2 * total * share + whole) // (2 * whole) AS expected_spend,
    row_number() OVER (PARTITION BY account_id ORDER BY total * share - spend * whole DESC, c.position) AS place
  FROM long l JOIN shares s USING (segment, column_name) JOIN spend_categories c USING (column_name))
SELECT account_id, segment, category, spend, expected_spend, expected_spend - spend AS gap FROM gaps WHERE place = 1
"""
