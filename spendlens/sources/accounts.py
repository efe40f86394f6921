"""Account snapshots: declared schema, reading, de-duplication and validity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens import SPEND_FEATURES
from spendlens.functions.exprs import collect_bounded

ACCOUNT_SCHEMA = T.StructType(
    [T.StructField("account_id", T.LongType()), T.StructField("channel", T.IntegerType()),
     T.StructField("region", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in SPEND_FEATURES]
)

PRIOR_SEGMENT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("scheme", T.StringType()),
    T.StructField("segment", T.IntegerType()),
    T.StructField("assigned_at", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a named Parquet table, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_accounts(spark: SparkSession, path: str, fmt: str = "parquet",
                  schema: T.StructType = ACCOUNT_SCHEMA) -> DataFrame:
    """Read an account snapshot with its declared schema.

    CSV input needs a header and fails on any malformed record; Parquet input
    fails when a column's stored type does not match the schema.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "FAILFAST")
    return reader.format(fmt).load(path)


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write an unchanged copy of a snapshot to a new path."""
    writer = df.write
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def distinct_accounts(df: DataFrame, id_col: str = "account_id") -> DataFrame:
    """One row per key; rows sharing a key are copies, so any one is kept."""
    return df.dropDuplicates([id_col])


def spend_ok(features: Sequence[str] = SPEND_FEATURES) -> Column:
    """True when every feature is present and non-negative (zeros are valid)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() & (F.col(c) >= 0) for c in features])


def valid_accounts(df: DataFrame, id_col: str = "account_id",
                   features: Sequence[str] = SPEND_FEATURES) -> DataFrame:
    """Distinct accounts whose features are all non-null and >= 0.

    The filter runs before the de-duplication so that it reaches the scan;
    copies of a key carry the same values, so the order does not matter.
    """
    return distinct_accounts(df.filter(spend_ok(features)), id_col)


def check_feature_order(df: DataFrame, features: Sequence[str] = SPEND_FEATURES) -> None:
    """Raise unless the features exist and appear in this relative order."""
    cols = df.columns
    missing = [c for c in features if c not in cols]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    positions = [cols.index(c) for c in features]
    if positions != sorted(positions):
        raise ValueError(f"feature columns out of order: {[cols[p] for p in positions]}")


def load_accounts(spark: SparkSession, data_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """The snapshot with its declared schema, one row per account, values unchanged."""
    raw = read_accounts(spark, table_path(data_dir, "wholesale_accounts"))
    if snapshot_path is not None:
        write_snapshot(raw, snapshot_path)
    return distinct_accounts(raw)


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw snapshot as stored (repeats included), with the declared schema."""
    return read_accounts(spark, table_path(data_dir, "wholesale_accounts"))


def prior_labels(spark: SparkSession, data_dir: str, scheme: str | None = None) -> DataFrame:
    """Stored segment labels, optionally of one scheme: (account_id, scheme, segment)."""
    df = read_table(spark, data_dir, "prior_segments", PRIOR_SEGMENT_SCHEMA)
    if scheme is not None:
        df = df.filter(F.col("scheme") == scheme)
    return df.select("account_id", "scheme", "segment")


def labelled_accounts(spark: SparkSession, data_dir: str, scheme: str) -> DataFrame:
    """Valid accounts joined to one stored scheme; unlabelled accounts are left out."""
    labels = prior_labels(spark, data_dir, scheme).select("account_id", "segment")
    return valid_accounts(accounts(spark, data_dir)).join(labels, "account_id", "inner")


def context_labels(spark: SparkSession, data_dir: str, context: str) -> DataFrame:
    """(code, label) decoding of one context column; a fixed lookup table."""
    return (read_table(spark, data_dir, "context_codes")
            .filter(F.col("context") == context)
            .select(F.col("code").cast("int").alias("code"), "label")
            .dropDuplicates(["code"]))


def category_labels(spark: SparkSession, data_dir: str) -> list[tuple[int, str, str]]:
    """(position, column_name, label) of the spend categories, in fixed order.

    The category table is a fixed lookup (one row per category); it is read
    with a bound on its size before reaching the driver.
    """
    rows = collect_bounded(read_table(spark, data_dir, "spend_categories").select("position", "column_name", "label"), 1000)
    return sorted((int(r["position"]), r["column_name"], r["label"]) for r in rows)
