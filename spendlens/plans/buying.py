"""How accounts buy through the year: baskets, order activity, seasons, and moves between segments.

All jobs read invoice lines, of which a re-sent copy never counts twice.  Lines
are first added up per account and invoice, quarter or month, so that an account
with a tenth of all lines is a few rows by the time rows of one key meet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.functions.exprs import collect_bounded, nearest_centre
from spendlens.functions.ranking import position_within
from spendlens.operators.features import apply_scaler, fit_scaler
from spendlens.sources.accounts import category_labels, prior_labels, read_table
from spendlens.sources.invoices import category_index, counted_lines, year_bounds
from spendlens.storage import materialize, scratch_path


def year_lines(spark: SparkSession, data_dir: str, year: int, keep: Sequence[str]) -> DataFrame:
    """The year's counted lines, each once, with the columns ``keep``."""
    labels = [(column, label) for _, column, label in category_labels(spark, data_dir)]
    return counted_lines(read_table(spark, data_dir, "invoice_lines"), labels, year, keep)


def month_of(time: str, year: int) -> Column:
    """UTC month of a time within the year, whatever the session's time zone."""
    starts = [F.lit(dt.datetime(year, m, 1, tzinfo=dt.timezone.utc)) for m in range(2, 13)]
    return sum(((F.col(time) >= start).cast("int") for start in starts), F.lit(1))


def segments_of(spark: SparkSession, data_dir: str, scheme: str) -> DataFrame:
    return prior_labels(spark, data_dir, scheme).select("account_id", "segment")


def nearest_segment(scaled: DataFrame, segments: DataFrame) -> Callable[[Sequence[Column]], Column]:
    """How to find the segment whose mean of ``scaled`` is nearest to given features; ties go to the lower segment, and without any the result is null."""
    means = scaled.join(segments, "account_id").groupBy("segment").agg(*[F.avg(c).alias(c) for c in SPEND_FEATURES])
    centres = collect_bounded(means.orderBy("segment"))
    if not centres:
        return lambda features: F.lit(None).cast("int")
    names = F.array(*[F.lit(r["segment"]) for r in centres])
    return lambda features: F.element_at(names, nearest_centre(features, [[r[c] for c in SPEND_FEATURES] for r in centres])["cluster"] + 1)


def category_cross_sell(spark: SparkSession, data_dir: str, scheme: str = "k2", year: int = 2025) -> DataFrame:
    """Which categories does each segment buy on the same invoice?

    An invoice's categories become one bit mask, and a segment has few
    different masks, so pairs are counted from a small table.  ``lift``
    above 1 means that two categories share an invoice more often than chance.
    """
    labels = [(column, label) for _, column, label in category_labels(spark, data_dir)]
    start, end = year_bounds(year)
    lines = read_table(spark, data_dir, "invoice_lines").where((F.col("invoiced_at") >= start) & (F.col("invoiced_at") < end) & (F.col("amount_cents") > 0))
    lines = lines.select("account_id", "invoice_id", category_index(F.col("category"), labels).alias("category")).where("category is not null")
    baskets = lines.groupBy("account_id", "invoice_id").agg(F.bit_or(F.expr("shiftleft(1L, category)")).alias("bought"))
    masks = baskets.groupBy("account_id", "bought").count().join(segments_of(spark, data_dir, scheme), "account_id", "left")
    masks = masks.groupBy("segment", "bought").agg(F.sum("count").alias("n"))
    pairs = [F.struct(F.lit(labels[a][1]).alias("category_a"), F.lit(labels[b][1]).alias("category_b"), F.lit(1 << a).cast("long").alias("a"), F.lit(1 << b).cast("long").alias("b"))
             for a, b in combinations(range(len(labels)), 2)]

    def holding(*bits: str) -> Column:
        both = [F.col("bought").bitwiseAND(F.col(b)) != 0 for b in bits]
        return F.sum(F.when(both[0] & both[-1], F.col("n")).otherwise(0))

    counted = masks.select("segment", "bought", "n", F.inline(F.array(*pairs))).groupBy("segment", "category_a", "category_b").agg(
        F.sum("n").alias("n_baskets"), holding("a").alias("n_a"), holding("b").alias("n_b"), holding("a", "b").alias("n_both"))
    chance = F.col("n_a").cast("double") * F.col("n_b")
    return counted.withColumn("lift", F.when(chance > 0, F.col("n_both").cast("double") * F.col("n_baskets") / chance))


def account_order_activity(spark: SparkSession, data_dir: str, scheme: str = "k2", year: int = 2025) -> DataFrame:
    """How often, how recently and for how much does each account order, and where does it rank in its segment?

    Ranks go by total spend, ties by account number; accounts without a segment are ranked among themselves.
    """
    lines = year_lines(spark, data_dir, year, ["invoice_id", "invoiced_at"]).withColumn("month", month_of("invoiced_at", year))
    invoices = lines.groupBy("account_id", "invoice_id").agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("month"))).alias("months"), F.max("invoiced_at").alias("last_invoiced_at"), F.sum("amount_cents").alias("total_cents"))
    accounts = invoices.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_invoices"), F.bit_count(F.bit_or("months")).cast("int").alias("n_months"),
                                                  F.max("last_invoiced_at").alias("last_invoiced_at"), F.sum("total_cents").alias("total_cents"))
    placed = position_within(accounts.join(segments_of(spark, data_dir, scheme), "account_id", "left"), ["segment"], "total_cents", "account_id", "spend_rank")
    return placed.select("account_id", "segment", "n_invoices", "n_months", "last_invoiced_at", "total_cents", "spend_rank")


def segment_seasonality(spark: SparkSession, data_dir: str, scheme: str = "k2", year: int = 2025) -> DataFrame:
    """Which months are strong or weak for a segment and category, against the average month?

    Months and categories without lines have a row too.  The index is null where
    the year's sum is not positive.
    """
    labels = category_labels(spark, data_dir)
    lines = year_lines(spark, data_dir, year, ["invoiced_at"]).withColumn("month", month_of("invoiced_at", year))
    spend = lines.groupBy("account_id", "feature", "month").agg(F.sum("amount_cents").alias("cents")).join(segments_of(spark, data_dir, scheme), "account_id", "left")
    months = materialize(spend.groupBy("segment", "feature", "month").agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("n_accounts")))
    cells = F.array(*[F.struct(F.lit(i).alias("feature"), F.lit(label).alias("category"), F.lit(m).alias("month")) for i, (_, _, label) in enumerate(labels) for m in range(1, 13)])
    grid = months.select(F.col("segment").alias("s")).distinct().select("s", F.inline(cells)).alias("g")
    m = months.alias("m")
    full = grid.join(m, F.col("g.s").eqNullSafe(F.col("m.segment")) & (F.col("g.feature") == F.col("m.feature")) & (F.col("g.month") == F.col("m.month")), "left")
    full = full.select(F.col("s").alias("segment"), "category", "g.month", F.coalesce("cents", F.lit(0)).alias("net_cents"), F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"))
    total = F.sum("net_cents").over(Window.partitionBy("segment", "category"))
    return full.withColumn("seasonal_index", F.when(total > 0, 12.0 * F.col("net_cents") / total))


def segment_trajectories(spark: SparkSession, data_dir: str, scheme: str = "k2", year: int = 2025, out_dir: str | None = None) -> DataFrame:
    """Does an account stay in its segment from quarter to quarter?

    Each quarter's spend is scaled over all account-quarters and given to the
    segment with the nearest centroid, the mean of the account-quarters with
    last year's label.  ``previous_segment`` is that of the latest earlier
    quarter with a row, so it reaches over gaps.  Quarters with a negative
    category are left out.  The share of accounts that kept their segment, per
    quarter, is written to ``out_dir``.
    """
    labels = [column for _, column, _ in category_labels(spark, data_dir)]
    lines = year_lines(spark, data_dir, year, ["invoiced_at"]).withColumn("quarter", F.ceil(month_of("invoiced_at", year) / 3).cast("int"))
    sums = [F.coalesce(F.sum(F.when(F.col("feature") == labels.index(c), F.col("amount_cents"))), F.lit(0)).alias(c) for c in SPEND_FEATURES]
    spend = lines.groupBy("account_id", "quarter").agg(*sums).where(F.least(*SPEND_FEATURES) >= 0)
    spend = materialize(spend.select("account_id", "quarter", *[(F.col(c) / 100.0).alias(c) for c in SPEND_FEATURES]))
    scaled = apply_scaler(spend, fit_scaler(spend), "account_id", keep=["quarter"])
    segment = nearest_segment(scaled, segments_of(spark, data_dir, scheme))([F.col(c) for c in SPEND_FEATURES])
    placed = scaled.select("account_id", "quarter", segment.alias("segment"))
    placed = materialize(placed.withColumn("previous_segment", F.lag("segment").over(Window.partitionBy("account_id").orderBy("quarter"))))
    moved = placed.where("previous_segment is not null").groupBy("quarter").agg(F.count(F.lit(1)).alias("n_accounts"), F.avg((F.col("segment") == F.col("previous_segment")).cast("double")).alias("kept_share"))
    moved.write.parquet(f"{out_dir or scratch_path(spark, 'segment_trajectories')}/kept")
    return placed


# The year's counted lines, one for each line_id, with the category's position.
_LINES_SQL = """
  SELECT DISTINCT ON (line_id) l.*, c.position, c.label, c.column_name
  FROM invoice_lines l JOIN spend_categories c ON lower(trim(l.category, ' ' || chr(9))) = lower(c.label)
  WHERE l.invoiced_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND l.invoiced_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND l.amount_cents IS NOT NULL
"""
_LABELS_SQL = "SELECT account_id, segment FROM prior_segments WHERE scheme = 'k2'"

CATEGORY_CROSS_SELL_SQL = f"""
WITH bought AS (SELECT DISTINCT account_id, invoice_id, position FROM ({_LINES_SQL}) WHERE amount_cents > 0),
baskets AS (SELECT b.account_id, invoice_id, list(position) AS held, any_value(segment) AS segment FROM bought b LEFT JOIN ({_LABELS_SQL}) s USING (account_id) GROUP BY ALL),
pairs AS (SELECT a.position AS a, b.position AS b, a.label AS category_a, b.label AS category_b FROM spend_categories a JOIN spend_categories b ON a.position < b.position)
SELECT segment, category_a, category_b, count(*) AS n_baskets, count(*) FILTER (list_contains(held, a)) AS n_a, count(*) FILTER (list_contains(held, b)) AS n_b,
  count(*) FILTER (list_contains(held, a) AND list_contains(held, b)) AS n_both,
  CASE WHEN n_a > 0 AND n_b > 0 THEN n_both * n_baskets / (n_a * n_b) END AS lift
FROM baskets, pairs GROUP BY ALL
"""

ACCOUNT_ORDER_ACTIVITY_SQL = f"""
WITH activity AS (
  SELECT account_id, count(DISTINCT invoice_id) AS n_invoices, count(DISTINCT month(invoiced_at))::INT AS n_months,
    max(invoiced_at) AT TIME ZONE 'UTC' AS last_invoiced_at, sum(amount_cents)::BIGINT AS total_cents
  FROM ({_LINES_SQL}) GROUP BY account_id)
SELECT account_id, segment, n_invoices, n_months, last_invoiced_at, total_cents,
  row_number() OVER (PARTITION BY segment ORDER BY total_cents DESC, account_id) AS spend_rank
FROM activity LEFT JOIN ({_LABELS_SQL}) USING (account_id)
"""

SEGMENT_SEASONALITY_SQL = f"""
WITH lines AS (SELECT l.*, segment FROM ({_LINES_SQL}) l LEFT JOIN ({_LABELS_SQL}) USING (account_id)),
cells AS (SELECT * FROM (SELECT DISTINCT segment FROM lines), (SELECT label AS category FROM spend_categories), (SELECT unnest(range(1, 13))::INT AS month)),
sums AS (SELECT c.*, coalesce(sum(amount_cents), 0)::BIGINT AS net_cents, count(DISTINCT account_id) AS n_accounts
  FROM cells c LEFT JOIN lines l ON l.segment IS NOT DISTINCT FROM c.segment AND l.label = c.category AND month(l.invoiced_at) = c.month GROUP BY ALL)
SELECT *, CASE WHEN sum(net_cents) OVER w > 0 THEN 12.0 * net_cents / sum(net_cents) OVER w END AS seasonal_index FROM sums WINDOW w AS (PARTITION BY segment, category)
"""

_FEATURES_SQL = [f"ln(1 + coalesce(sum(amount_cents) FILTER (column_name = '{c}'), 0) / 100.0) AS {c}" for c in SPEND_FEATURES]
SEGMENT_TRAJECTORIES_SQL = f"""
WITH spend AS (SELECT account_id, quarter(invoiced_at)::INT AS quarter, {", ".join(_FEATURES_SQL)} FROM ({_LINES_SQL}) GROUP BY ALL
  HAVING {" AND ".join(f"coalesce(sum(amount_cents) FILTER (column_name = '{c}'), 0) >= 0" for c in SPEND_FEATURES)}),
scaled AS (SELECT account_id, quarter, {", ".join(f"({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_pop({c}) OVER (), 0), 1) AS {c}" for c in SPEND_FEATURES)} FROM spend),
centres AS (SELECT segment AS s, {", ".join(f"avg({c}) AS c_{c}" for c in SPEND_FEATURES)} FROM scaled JOIN ({_LABELS_SQL}) USING (account_id) GROUP BY ALL),
placed AS (SELECT account_id, quarter, arg_min(s, ({" + ".join(f"({c} - c_{c}) ** 2" for c in SPEND_FEATURES)}, s)) AS segment FROM scaled, centres GROUP BY ALL)
SELECT *, lag(segment) OVER (PARTITION BY account_id ORDER BY quarter) AS previous_segment FROM placed
"""
