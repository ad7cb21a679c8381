"""Streams and incremental feature tables over increments landed one file at a time."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardwatch.operators import cleaning, features
from cardwatch.streaming import jobs
from tests.helpers import to_pandas


@pytest.fixture(scope="module")
def landing(spark, data_root):
    """A landing folder and the sf0.001 log cut into three parts in arrival order."""
    source = os.path.join(data_root, "sf0.001")
    log = spark.read.parquet(os.path.join(source, "payment_messages.parquet"))
    ordered = log.withColumn("_n", F.row_number().over(
        Window.orderBy("timestamp", "partition", "offset")))
    total = log.count()
    cuts = [0, total // 3, 2 * total // 3, total + 1]
    parts = [ordered.where((F.col("_n") > lo) & (F.col("_n") <= hi)).drop("_n").toPandas()
             for lo, hi in zip(cuts, cuts[1:])]
    folder = tempfile.mkdtemp(prefix="landing-")
    holders = spark.read.parquet(os.path.join(source, "cardholders.parquet"))
    return folder, parts, holders, log.schema


def _land(spark, folder, part, index, schema):
    path = os.path.join(folder, f"payment_messages-{index}.parquet")
    spark.createDataFrame(part, schema).coalesce(1).write.parquet(path + ".dir")
    written = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
    os.rename(os.path.join(path + ".dir", written), path)


def _expected(spark, folder, holders):
    log = spark.read.parquet(os.path.join(folder, "payment_messages-*.parquet"))
    return to_pandas(features.serving_features(cleaning.clean_transactions(log), holders))


def test_validation_stream_sums_to_batch(spark, data_root):
    from cardwatch.plans import transactions
    source = os.path.join(data_root, "sf0.01")
    stream = {r[0]: r[1] for r in jobs.validation_counts(spark, source)
              .groupBy("outcome").agg(F.sum("records")).collect()}
    batch = {r[0]: r[1] for r in transactions.validation_summary(spark, source).collect()}
    assert stream == {k: v for k, v in batch.items() if k in cleaning.OUTCOMES and v > 0}


def test_alerts_once_per_transaction(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    out = jobs.alerts(spark, source)
    rows = out.collect()
    assert len(rows) == len({r["transaction_id"] for r in rows})
    scores = spark.read.parquet(os.path.join(source, "model_scores.parquet"))
    firsts = (scores.where(F.col("fraud_probability") >= F.col("threshold_used"))
              .groupBy("transaction_id").agg(F.min(F.struct("scored_at", "model_version")).alias("m"))
              .collect())
    want = {r[0]: (r[1][0], r[1][1]) for r in firsts}
    assert {r["transaction_id"]: (r["scored_at"], r["model_version"]) for r in rows} == want
