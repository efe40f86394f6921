"""Data-quality checks on a raw snapshot.

All per-column counts are computed in one aggregation pass; duplicate rows
need one grouped count over the non-key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.sources.accounts import check_feature_order, distinct_accounts


def duplicate_rows(df: DataFrame, key_col: str | None = "account_id") -> int:
    """Rows equal to an earlier row in every column but the key (copies after the first)."""
    cols = [c for c in df.columns if c != key_col]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    row = grouped.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("d")).collect()[0]
    return int(row["d"])


def profile_table(df: DataFrame, key_col: str | None = "account_id") -> DataFrame:
    """Per column: SQL type name, rows, nulls, distinct non-null values, and duplicate rows."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"m{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
    stats = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col("__n").alias("n_rows"), F.col(f"m{i}").alias("n_missing"),
                 F.col(f"d{i}").cast("long").alias("n_distinct"))
        for i, c in enumerate(cols)])
    long = stats.select(F.inline(rows))
    dup = F.lit(duplicate_rows(df, key_col)).cast("long").alias("duplicate_rows")
    return long.select("column_name", "data_type", "n_rows", "n_missing", "n_distinct", dup)


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Rows, nulls and distinct counts per column in bounded memory.

    Columns are stacked into (column, value-as-text) rows so that one
    HyperLogLog++ sketch (relative error ``rsd``) runs per column group.
    Columns whose estimate is below ``exact_below`` are recounted exactly; a
    set of so few values is itself bounded.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns])))
    est = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("v").isNull()).alias("n_missing"),
        F.approx_count_distinct("v", rsd).alias("approx_distinct"))
    small = [r["column_name"] for r in est.filter(F.col("approx_distinct") < exact_below).collect()]
    if not small:
        return est
    exact = (long.filter(F.col("column_name").isin(small)).groupBy("column_name")
             .agg(F.size(F.collect_set("v")).cast("long").alias("exact")))
    return (est.join(F.broadcast(exact), "column_name", "left")
            .select("column_name", "n_rows", "n_missing",
                    F.coalesce(F.col("exact"), F.col("approx_distinct")).cast("long").alias("approx_distinct")))


def _check(name: str, column: str | None, n) -> F.Column:
    return F.struct(F.lit(name).alias("check_name"), F.lit(column).cast("string").alias("column_name"),
                    n.cast("long").alias("n"))


def quality_report(df: DataFrame, features: Sequence[str] = SPEND_FEATURES,
                   key_col: str | None = "account_id") -> DataFrame:
    """Missing, negative, zero, constant and duplicate counts with a pass flag.

    A column is constant when it holds at most one distinct value, NULL
    counted as a value.  ``overall`` adds every count except zeros; zeros are
    reported but never fail the check.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(cols):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"m{i}"))
        nonnull = F.count(col)
        aggs.append(F.when((nonnull == 0) | ((nonnull == F.count(F.lit(1))) & (F.min(col) == F.max(col))), 1)
                    .otherwise(0).cast("long").alias(f"k{i}"))
    for j, c in enumerate(features):
        aggs.append(F.count_if(F.col(c) < 0).alias(f"neg{j}"))
        aggs.append(F.count_if(F.col(c) == 0).alias(f"zero{j}"))
    stats = df.agg(*aggs).withColumn("duplicate_rows", F.lit(duplicate_rows(df, key_col)).cast("long"))
    items = []
    for i, c in enumerate(cols):
        items.append(_check("missing", c, F.col(f"m{i}")))
    for j, c in enumerate(features):
        items.append(_check("negative", c, F.col(f"neg{j}")))
        items.append(_check("zero", c, F.col(f"zero{j}")))
    for i, c in enumerate(cols):
        items.append(_check("constant", c, F.col(f"k{i}")))
    items.append(_check("duplicate", None, F.col("duplicate_rows")))
    overall = F.col("duplicate_rows")
    for i in range(len(cols)):
        overall = overall + F.col(f"m{i}") + F.col(f"k{i}")
    for j in range(len(features)):
        overall = overall + F.col(f"neg{j}")
    items.append(_check("overall", None, overall))
    long = stats.select(F.inline(F.array(*items)))
    return long.withColumn("ok", F.when(F.col("check_name") == "zero", F.lit(True)).otherwise(F.col("n") == 0))


def spend_violations(df: DataFrame, id_col: str = "account_id",
                     features: Sequence[str] = SPEND_FEATURES) -> DataFrame:
    """One row per account and spend column that is missing or negative; zeros are valid."""
    check_feature_order(df, features)
    long = distinct_accounts(df, id_col).unpivot(
        [id_col], list(features), "column_name", "value")
    rule = F.when(F.col("value").isNull(), "missing").when(F.col("value") < 0, "negative")
    return (long.withColumn("rule", rule).filter(F.col("rule").isNotNull())
            .select(F.col(id_col), "column_name", "rule", F.col("value").cast("long").alias("value")))


class InvalidInputError(ValueError):
    """Raised when a run must stop because of invalid input rows."""


def enforce_valid(df: DataFrame, violations: DataFrame, mode: str = "raise",
                  id_col: str = "account_id") -> DataFrame:
    """Stop on any violation (``mode='raise'``) or drop the listed accounts (``'quarantine'``)."""
    if mode == "raise":
        bad = violations.limit(1).count()
        if bad:
            raise InvalidInputError("input has missing or negative spend values")
        return df
    if mode == "quarantine":
        return df.join(violations.select(id_col).distinct(), id_col, "left_anti")
    raise ValueError(f"unknown mode {mode!r}")


def value_counts(df: DataFrame, contexts: Sequence[str] = ("channel", "region"),
                 id_col: str = "account_id") -> DataFrame:
    """Accounts per stored code of each context column; NULL is its own code."""
    long = distinct_accounts(df, id_col).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("context"), F.col(c).cast("int").alias("code"))
                           for c in contexts])))
    return long.groupBy("context", "code").agg(F.count(F.lit(1)).alias("n"))
