"""Synthetic generators: laws within 4 standard errors, and determinism under repartitioning."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.draws import uniform
from cardwatch.operators import synthetic
from cardwatch.plans import synthetic as jobs


def _within(share, p, n, k=4.0):
    return abs(share - p) <= k * math.sqrt(p * (1 - p) / n) + 1e-12


def test_draw_check_value(spark):
    assert spark.range(1).select(uniform(42, "age", F.lit(7))).first()[0] == pytest.approx(
        0.7429291494190693, abs=1e-15)


def test_cardholders_law_and_determinism(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    a = jobs.generate_cardholders(spark, folder)
    rows = a.collect()
    assert len(rows) == len({r["customer_id"] for r in rows})
    cities = {c[0]: c for c in synthetic.CITY_LIST}
    for r in rows:
        assert 18 <= r["customer_age"] <= 75
        assert r["customer_monthly_limit"] in synthetic.LIMITS
        c = cities[r["customer_home_city"]]
        assert (r["home_lat"], r["home_lon"]) == (c[1], c[2])
        fixed = ((2 if r["customer_age"] < 25 else 1 if r["customer_age"] > 60 else 0)
                 + (3 if r["customer_monthly_limit"] >= 5000 else
                    2 if r["customer_monthly_limit"] >= 2500 else 1)
                 + (2 if c[3] else 1))
        assert fixed <= r["risk_score"] <= min(10, fixed + 4) and 2 <= r["risk_score"] <= 10
    n = len(rows)
    for limit in synthetic.LIMITS:
        share = sum(r["customer_monthly_limit"] == limit for r in rows) / n
        assert _within(share, 0.25, n)
    shuffled = synthetic.generate_cardholders(
        spark.read.parquet(os.path.join(folder, "cardholders.parquet"))
        .select("customer_id").repartition(7), 42)
    assert sorted(shuffled.collect()) == sorted(rows)


def test_sample_customers_uniform_and_stable(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    draws = jobs.sample_customers(spark, folder, n=20000)
    rows = draws.collect()
    assert sorted(r["draw_id"] for r in rows) == list(range(20000))
    ids = [r["customer_id"] for r in
           spark.read.parquet(os.path.join(folder, "cardholders.parquet")).collect()]
    half = set(sorted(ids)[: len(ids) // 2])
    f = len(half) / len(ids)
    share = sum(r["customer_id"] in half for r in rows) / len(rows)
    assert _within(share, f, len(rows))
    assert sorted(jobs.sample_customers(spark, folder, n=20000).collect()) == sorted(rows)


def test_training_data_fraud_share(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    df = jobs.generate_training_data(spark, folder, n=20000)
    n, frauds, ids = df.agg(F.count("*"), F.sum("is_fraud"),
                            F.count_distinct("transaction_id")).first()
    assert n == ids == 20000
    assert _within(frauds / n, 0.1225, n)
    amounts_ok = df.join(jobs.generate_cardholders(spark, folder), "customer_id").where(
        (F.col("amount") < 5) | (F.col("amount") > F.col("customer_monthly_limit") * 1.5))
    assert amounts_ok.count() == 0


def test_label_rules_law(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = jobs.label_fraud(spark, folder)
    n, share = labels.agg(F.count("*"), F.avg("is_fraud")).first()
    assert n == spark.read.parquet(os.path.join(folder, "labelled_payments.parquet")).count()
    assert 0.02 <= share <= 0.5


def test_temporal_profile_weights(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    hours = [0.0] * 24
    hours[3], hours[15] = 1.0, 3.0
    out = jobs.temporal_profile(spark, folder, hour_weights=hours).collect()
    got = [int(r["timestamp"][11:13]) for r in out]
    assert set(got) <= {3, 15}
    assert _within(sum(h == 15 for h in got) / len(got), 0.75, len(got))
    assert max(r["timestamp"] for r in out) <= synthetic.DEFAULT_AS_OF


def test_training_tables_are_consistent(spark, data_root):
    import tempfile

    folder = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="training-")
    customers_path, labelled_path = jobs.write_training_data(spark, folder, out, n=5000)
    customers = spark.read.parquet(customers_path)
    labelled = spark.read.parquet(labelled_path)
    assert labelled.join(customers, "customer_id", "left_anti").count() == 0
    assert customers.count() == customers.select("customer_id").distinct().count()
    again = spark.read.parquet(jobs.write_training_data(spark, folder, tempfile.mkdtemp(), n=5000)[1])
    assert sorted(again.collect()) == sorted(labelled.collect())
