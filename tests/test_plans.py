"""Scale guards: filters and column pruning reach the scan; no row-at-a-time Python UDFs."""

from __future__ import annotations

import os
import pathlib
import re

from pyspark.sql import functions as F

from spendlens.sources.accounts import accounts, valid_accounts
from spendlens.sources.invoices import counted_lines

PACKAGE = pathlib.Path(__file__).resolve().parent.parent / "spendlens"


def plan_text(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_valid_account_filter_reaches_scan(spark, small_dir):
    plan = plan_text(valid_accounts(accounts(spark, small_dir)).select("account_id", "fresh"))
    assert "PushedFilters: [IsNotNull(fresh), GreaterThanOrEqual(fresh,0)" in plan
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "channel" not in scan and "region" not in scan


def test_invoice_year_filter_reaches_scan(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "invoice_lines.parquet"))
    plan = plan_text(counted_lines(lines, [("fresh", "Fresh")], 2025))
    assert "GreaterThanOrEqual(invoiced_at" in plan and "LessThan(invoiced_at" in plan
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "memo" not in scan and "source" not in scan


def test_no_row_at_a_time_python_udfs():
    for path in PACKAGE.rglob("*.py"):
        text = path.read_text()
        assert not re.search(r"\bF\.udf\b|@udf\b|\budf\(", text), path


def test_aggregates_combine_map_side(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "invoice_lines.parquet"))
    per_account = counted_lines(lines, [("fresh", "Fresh")], 2025).groupBy("account_id").agg(F.sum("amount_cents"))
    plan = plan_text(per_account)
    assert plan.count("HashAggregate") >= 2 and "SortAggregate" not in plan
