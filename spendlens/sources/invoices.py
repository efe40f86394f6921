"""Annual category spend built from invoice lines.

The rollup is a filter (pushed to the Parquet scan), a de-duplication on
``line_id`` (hash-partitioned on a uniform key) and a grouped sum with
map-side partial aggregation, so a chain account holding a large share of all
lines is combined inside each task before the shuffle and never lands whole
in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES

INVOICE_COLUMNS = ("line_id", "invoice_id", "account_id", "category", "amount_cents",
                   "invoiced_at", "received_at", "source", "memo")


def year_bounds(year: int) -> tuple[Column, Column]:
    """UTC instants [start, end) of a calendar year, independent of the session time zone."""
    start = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc)
    return F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")


def category_key(category: Column) -> Column:
    """Category text with leading/trailing spaces and tabs removed, lower-cased."""
    return F.lower(F.regexp_replace(category, r"^[ \t]+|[ \t]+$", ""))


def category_index(category: Column, labels: Sequence[tuple[str, str]]) -> Column:
    """Position (0-based) in ``labels`` of a raw category, or NULL when it matches none.

    ``labels`` pairs each feature column with its label; matching ignores case
    and surrounding blanks.  An integer keeps later aggregations on
    fixed-width hash buffers.
    """
    key = category_key(category)
    out = F.lit(None).cast("int")
    for i, (_, label) in reversed(list(enumerate(labels))):
        out = F.when(key == F.lit(label.lower()), F.lit(i)).otherwise(out)
    return out


def classify_lines(lines: DataFrame, labels: Sequence[tuple[str, str]], year: int) -> DataFrame:
    """Add ``feature`` (category position or NULL) and ``reason`` (NULL when the line counts)."""
    start, end = year_bounds(year)
    feature = category_index(F.col("category"), labels)
    reason = (F.when((F.col("invoiced_at") < start) | (F.col("invoiced_at") >= end), F.lit("outside_year"))
              .when(F.col("amount_cents").isNull(), F.lit("missing_amount"))
              .when(feature.isNull(), F.lit("unknown_category")))
    return lines.withColumn("feature", feature).withColumn("reason", reason)


def counted_lines(lines: DataFrame, labels: Sequence[tuple[str, str]], year: int, keep: Sequence[str] = ()) -> DataFrame:
    """Lines that count toward the year's spend, one per ``line_id``, with the columns ``keep``."""
    start, end = year_bounds(year)
    feature = category_index(F.col("category"), labels)
    kept = (lines
            .filter((F.col("invoiced_at") >= start) & (F.col("invoiced_at") < end)
                    & F.col("amount_cents").isNotNull())
            .withColumn("feature", feature)
            .filter(F.col("feature").isNotNull()))
    return kept.select("line_id", "account_id", "feature", "amount_cents", *keep).dropDuplicates(["line_id"])


def quarantined_lines(lines: DataFrame, labels: Sequence[tuple[str, str]], year: int) -> DataFrame:
    """Lines that do not count, with the reason; kept for inspection, never silently dropped."""
    return classify_lines(lines, labels, year).filter(F.col("reason").isNotNull()).drop("feature")


def rollup_counted(counted: DataFrame, labels: Sequence[tuple[str, str]],
                   features: Sequence[str] = SPEND_FEATURES) -> DataFrame:
    """Per-account sums of counted lines: one column per feature, n_lines, total_cents."""
    index = {col: i for i, (col, _) in enumerate(labels)}
    aggs = [F.coalesce(F.sum(F.when(F.col("feature") == F.lit(index.get(f, -1)), F.col("amount_cents"))),
                       F.lit(0)).cast("long").alias(f) for f in features]
    out = counted.groupBy("account_id").agg(*aggs, F.count(F.lit(1)).alias("n_lines"))
    total = None
    for f in features:
        total = F.col(f) if total is None else total + F.col(f)
    return out.withColumn("total_cents", total.cast("long"))


def annual_spend(lines: DataFrame, labels: Sequence[tuple[str, str]], year: int = 2025,
                 features: Sequence[str] = SPEND_FEATURES) -> DataFrame:
    """One row per account with at least one counted line in the year."""
    return rollup_counted(counted_lines(lines, labels, year), labels, features)
