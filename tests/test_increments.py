"""Increments that are odd in one way or another: without valid rows, or with changed cardholders."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import cleaning, features
from cardwatch.operators.running import with_earlier
from cardwatch.plans import transactions
from cardwatch.sources.tables import MODEL_SCORES, PAYMENT_MESSAGES
from cardwatch.streaming import jobs
from tests.helpers import to_pandas

#: Made up: an object that closes the array it might be checked in, and other near misses.
NOT_ONE_OBJECT = ['{"a":1}] [{"b":2}', '{"a":1} junk', '{"a":1},0],[{"b":1}', '{"a":1}{"b":2}', '[{"a":1}]', "1"]


def message(offset, payload, minutes=0):
    """One made-up log record."""
    import datetime as dt
    value = payload if isinstance(payload, str) else json.dumps(payload)
    at = dt.datetime(2026, 9, 20) + dt.timedelta(minutes=minutes)
    return b"1", value.encode(), "t", 0, offset, at, 0


def payment(tid, day, customer="1", amount=10.0):
    return {"transaction_id": tid, "customer_id": customer, "amount": amount, "timestamp": f"2026-09-{day:02} 10:00:00"}


def land(spark, folder, table, number, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{table}-{number}.parquet"))


@pytest.mark.parametrize("text", NOT_ONE_OBJECT)
def test_only_whole_objects_are_payloads(spark, tmp_path, text):
    land(spark, str(tmp_path), "payment_messages", 0, [message(0, text), message(1, '{"b":{"c":"}]"}}')], PAYMENT_MESSAGES)
    os.rename(tmp_path / "payment_messages-0.parquet", tmp_path / "payment_messages.parquet")
    assert [r["offset"] for r in transactions.parse_payload_evolving(spark, str(tmp_path)).collect()] == [1]
    outcomes = {r[0]: r[1] for r in transactions.validation_summary(spark, str(tmp_path)).collect()}
    assert outcomes["not_json"] == 1


def expected(spark, folder, holders):
    log = spark.read.schema(PAYMENT_MESSAGES).parquet(os.path.join(folder, "payment_messages-*.parquet"))
    return to_pandas(features.serving_features(cleaning.clean_transactions(log), holders))


def test_first_copies_and_alerts_pass_empty_increments(spark, tmp_path):
    import datetime as dt
    folder, at = str(tmp_path), dt.datetime(2026, 9, 1)
    payments = [[message(0, "broken")], [message(1, payment("a", 1))], [message(2, "broken")],
                [message(3, payment("a", 2)), message(4, payment("b", 2))]]
    scores = [[("a", "v", 0.1, 0, 0.5, at)], [("a", "v", 0.9, 1, 0.5, at)], [("b", "v", None, None, 0.5, at)],
              [("a", "v", 0.8, 1, 0.5, at), ("b", "v", 0.7, 1, 0.5, at)]]
    kept = [[], ["a"], ["a"], ["a", "b"]]
    for number, ids in enumerate(kept):
        land(spark, folder, "payment_messages", number, payments[number], PAYMENT_MESSAGES)
        land(spark, folder, "model_scores", number, scores[number], MODEL_SCORES)
        for job in (jobs.dedup_transactions, jobs.alerts):
            assert sorted(r.transaction_id for r in job(spark, folder).collect()) == ids


def test_earlier_rows_add_up_across_partitions(spark):
    # One key holds a third of all rows, and some keys are null.
    rows = [(None if i % 11 == 0 else "hot" if i % 3 == 0 else f"k{i % 17}", (i * 37) % 1000, i % 5) for i in range(1000)]
    table = spark.createDataFrame(rows, "k string, t int, v int").withColumn("pad", F.lit("x" * 100))
    # Small partitions, as a long table has them, so that keys span several.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {r.t: (r.total, r.most) for r in with_earlier(
            table, ["k"], ["t"], sums={"total": F.col("v")}, maxima={"most": F.col("v")}).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for k, t, _ in rows:
        earlier = [v for other, at, v in rows if other == k and at < t]
        assert found[t] == (sum(earlier), max(earlier, default=None))
