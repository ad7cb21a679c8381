"""Cases around bad records, shared storage, late records and versions of the stream jobs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.columns import money_sum
from cardwatch.operators import cleaning, metrics
from cardwatch.operators.model_inputs import MODEL_INPUTS, ModelInputError, check_model_inputs
from cardwatch.sources.tables import PAYMENT_MESSAGES
from cardwatch.streaming import jobs

DAY = dt.datetime(2026, 9, 1, 12)


def message(offset, event_time, appended=DAY, transaction="t1", amount=5.0, value=None):
    payload = {"transaction_id": transaction, "timestamp": event_time, "amount": amount,
               "customer_id": "c1"}
    text = value if value is not None else json.dumps(payload)
    return (None, bytearray(text.encode()), "payments", 0, offset, appended, 0)


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, PAYMENT_MESSAGES).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("text, expected", [
    ('{"a": 1}', True), (' {"a": 1} ', True), ("{}", True), ('{"a": 1} junk', False),
    ('{"a": 1}{"b": 2}', False), ('{"a": 1}, {"b": 2}', False), ("{'a': 1}", False),
    ("[1]", False), ("null", False), ("", False), (None, False)])
def test_only_one_json_object_counts(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(cleaning.is_json_object(F.col("t"))).first()
    assert row[0] is expected


def test_a_huge_amount_does_not_stop_a_sum(spark):
    rows = spark.createDataFrame([(1e17,), (2.25,), (None,)], "a double")
    assert rows.agg(money_sum(F.col("a"))).first()[0] == pytest.approx(1e17)
    assert spark.createDataFrame([(1e30,)], "a double").agg(money_sum(F.col("a"))).first()[0] < 1.1e26


def test_one_outlying_score_does_not_ruin_the_binned_area(spark):
    rows = [("v", float(i) / 1e4, int(i >= 500)) for i in range(1000)] + [("v", 1e6, 0)]
    df = spark.createDataFrame(rows, "model_version string, fraud_probability double, is_fraud int")
    exact = metrics.roc_auc(df, ["model_version"]).first()["roc_auc"]
    assert metrics.roc_auc_binned(df, ["model_version"]).first()["roc_auc"] == pytest.approx(exact, abs=0.005)


def test_class_ratio_is_zero_without_the_other_class(spark):
    row = metrics.class_weights(spark.createDataFrame([(1,), (1,)], "is_fraud int")).first()
    assert row["ratio_weight"] == 0.0


def test_a_fractional_hour_is_no_model_input(spark):
    columns = ", ".join(f"{name} {'double' if name == 'hour' else 'int'}" for name in MODEL_INPUTS)
    with pytest.raises(ModelInputError, match="hour"):
        check_model_inputs(spark.createDataFrame([], columns))
