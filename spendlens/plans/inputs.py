"""Jobs that build segmentation input from other tables: the customer x part
type spend table from order lines, the annual category rollup of invoice
lines, and this year's standardized invoice features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.operators.features import apply_scaler, fit_scaler
from spendlens.sources import invoices, orders
from spendlens.sources.accounts import category_labels, read_table
from spendlens.storage import materialize, scratch_path


def spend_by_part_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer x part-type spend (id, channel, region, six spend columns) from the order tables."""
    t = {n: read_table(spark, data_dir, n) for n in ("lineitem", "orders", "part", "customer", "nation", "region")}
    return orders.spend_by_part_type(t["lineitem"], t["orders"], t["part"], t["customer"], t["nation"], t["region"])


def _labels(spark, data_dir):
    return [(col, label) for _, col, label in category_labels(spark, data_dir)]


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "invoice_lines")


def annual_spend(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Per-account annual spend per category in cents, without writing it."""
    return invoices.annual_spend(_lines(spark, data_dir), _labels(spark, data_dir), year)


def annual_spend_rollup(spark: SparkSession, data_dir: str, year: int = 2025, out_dir: str | None = None) -> DataFrame:
    """Per-account annual spend per category in cents from invoice lines.

    The rollup and the uncounted lines (with their reason)
    are written as Parquet.
    """
    labels = _labels(spark, data_dir)
    lines = _lines(spark, data_dir)
    out = invoices.annual_spend(lines, labels, year)
    out_dir = out_dir or scratch_path(spark, "annual_spend_rollup")
    out.write.parquet(f"{out_dir}/annual_spend")
    invoices.quarantined_lines(lines, labels, year).write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/annual_spend")


def invoice_segment_features(spark: SparkSession, data_dir: str, year: int = 2025,
                             out_dir: str | None = None) -> DataFrame:
    """Standardized ln(1 + spend) features of this year's accounts; accounts with a negative sum are left out."""
    spend = annual_spend(spark, data_dir, year)
    kept = spend.filter(F.least(*[F.col(c) for c in SPEND_FEATURES]) >= 0)
    units = materialize(kept.select("account_id", *[(F.col(c).cast("double") / F.lit(100.0)).alias(c) for c in SPEND_FEATURES]))
    out = apply_scaler(units, fit_scaler(units), "account_id")
    out_dir = out_dir or scratch_path(spark, "invoice_segment_features")
    out.write.parquet(f"{out_dir}/invoice_features")
    invoices.quarantined_lines(_lines(spark, data_dir), _labels(spark, data_dir), year).write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/invoice_features")


# Reference SQL (DuckDB) for the invoice rollup of 2025.
ANNUAL_SPEND_ROLLUP_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (line_id) l.line_id, l.account_id, l.amount_cents, c.column_name
  FROM invoice_lines l
  JOIN spend_categories c ON lower(trim(l.category, ' ' || chr(9))) = lower(c.label)
  WHERE l.invoiced_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND l.invoiced_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND l.amount_cents IS NOT NULL
)
SELECT account_id,
  coalesce(sum(amount_cents) FILTER (WHERE column_name = 'fresh'), 0) AS fresh,
  coalesce(sum(amount_cents) FILTER (WHERE column_name = 'milk'), 0) AS milk,
  coalesce(sum(amount_cents) FILTER (WHERE column_name = 'grocery'), 0) AS grocery,
  coalesce(sum(amount_cents) FILTER (WHERE column_name = 'frozen'), 0) AS frozen,
  coalesce(sum(amount_cents) FILTER (WHERE column_name = 'detergents_paper'), 0) AS detergents_paper,
  coalesce(sum(amount_cents) FILTER (WHERE column_name = 'delicassen'), 0) AS delicassen,
  count(*) AS n_lines, sum(amount_cents) AS total_cents
FROM lines GROUP BY account_id
"""

SPEND_BY_PART_TYPE_SQL = """
WITH typed AS (
  SELECT o.o_custkey AS custkey, lower(p.p_type) AS t,
         CAST(round(l.l_extendedprice * 100) AS BIGINT) AS cents
  FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN part p ON p.p_partkey = l.l_partkey
  WHERE l.l_extendedprice IS NOT NULL
    AND p.p_type IN ('ECONOMY', 'LARGE', 'MEDIUM', 'PROMO', 'SMALL', 'STANDARD')
), spend AS (
  SELECT custkey,
    sum(cents) FILTER (WHERE t = 'economy') AS economy, sum(cents) FILTER (WHERE t = 'large') AS large,
    sum(cents) FILTER (WHERE t = 'medium') AS medium, sum(cents) FILTER (WHERE t = 'promo') AS promo,
    sum(cents) FILTER (WHERE t = 'small') AS small, sum(cents) FILTER (WHERE t = 'standard') AS standard
  FROM typed GROUP BY custkey
)
SELECT c.c_custkey AS id, c.c_mktsegment AS channel, r.r_name AS region,
  coalesce(s.economy, 0) / 100.0 AS economy, coalesce(s.large, 0) / 100.0 AS large,
  coalesce(s.medium, 0) / 100.0 AS medium, coalesce(s.promo, 0) / 100.0 AS promo,
  coalesce(s.small, 0) / 100.0 AS small, coalesce(s.standard, 0) / 100.0 AS standard
FROM customer c LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN region r ON r.r_regionkey = n.n_regionkey LEFT JOIN spend s ON s.custkey = c.c_custkey
"""
