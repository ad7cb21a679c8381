"""Scans of the named input tables with their fixed schemas.

Each table lives at ``<data_dir>/<name>.parquet``.  Reading with an explicit
schema skips footer inference and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYMENT_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CARDHOLDERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_age", T.IntegerType()),
    T.StructField("customer_home_city", T.StringType()),
    T.StructField("home_lat", T.DoubleType()),
    T.StructField("home_lon", T.DoubleType()),
    T.StructField("customer_monthly_limit", T.IntegerType()),
    T.StructField("risk_score", T.IntegerType()),
])

LABELLED_PAYMENTS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("transaction_city", T.StringType()),
    T.StructField("txn_lat", T.DoubleType()),
    T.StructField("txn_lon", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("fraud_probability", T.DoubleType()),
    T.StructField("is_fraud_predicted", T.IntegerType()),
    T.StructField("threshold_used", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

TRIAGE_UPDATES = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("analyst", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

CITIES = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("high_risk", T.IntegerType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("population", T.LongType()),
])

SCHEMAS = {
    "payment_messages": PAYMENT_MESSAGES,
    "cardholders": CARDHOLDERS,
    "labelled_payments": LABELLED_PAYMENTS,
    "model_scores": MODEL_SCORES,
    "triage_updates": TRIAGE_UPDATES,
    "cities": CITIES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one named table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_messages")


def cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cardholders")


def labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_payments")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def triage_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triage_updates")


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cities")


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _fitting_type(types: set[T.DataType]) -> T.DataType:
    """One type for a column whose type changed: text gives way, numbers and times widen."""
    typed = types - {T.StringType()}
    if len(typed) <= 1:
        return next(iter(typed or types))
    if all(isinstance(t, T.NumericType) for t in typed):
        return T.LongType() if all(isinstance(t, T.IntegralType) for t in typed) else T.DoubleType()
    if typed == {T.DateType(), T.TimestampType()}:
        return T.TimestampType()
    return T.StringType()


def read_evolving(spark: SparkSession, paths: list[str], base: str | None = None) -> DataFrame:
    """Read Parquet batches whose columns differ as one table, whatever their order.

    Columns are matched by name, and absent ones read as null.  A column whose type changed gets
    a type that fits all batches; text that doesn't read as that type is null.  With ``base``,
    the folder that holds the batches, folder names like ``batch=3`` become columns.  Batches
    with the same columns share one scan, so the plan grows with the changes, not the batches.
    """
    alike: dict[tuple[tuple[str, T.DataType], ...], list[str]] = {}
    for path in sorted(paths):
        schema = spark.read.option("mergeSchema", "true").parquet(path).schema
        alike.setdefault(tuple(sorted(((f.name, f.dataType) for f in schema), key=lambda f: f[0])), []).append(path)
    seen: dict[str, set[T.DataType]] = {}
    for columns in alike:
        for name, kind in columns:
            seen.setdefault(name, set()).add(kind)
    options = {"basePath": base} if base else {}
    parts = []
    for columns, group in alike.items():
        rows = spark.read.options(**options).schema(
            T.StructType([T.StructField(name, kind) for name, kind in columns])).parquet(*group)
        known = dict(columns)
        parts.append(rows.select(*[
            F.col(name) if name not in known or _fitting_type(seen[name]) == known[name]
            else F.col(name).try_cast(_fitting_type(seen[name])).alias(name) for name in rows.columns]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
