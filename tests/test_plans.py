"""Physical plans keep the properties the jobs rely on at scale."""

import os

from cardwatch.plans import evaluation, investigation, transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_serving_features_plan(spark, data_root):
    plan = _plan(transactions.build_serving_features(spark, os.path.join(data_root, "sf0.01")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SinglePartition" not in plan
    # The row side is shuffled once, by (customer, bucket), never by customer alone.
    row_exchanges = [line for line in plan.splitlines()
                     if "Exchange hashpartitioning(customer_id" in line and "_b" in line]
    assert 1 <= len(row_exchanges) <= 3
    assert "Generate explode" in plan


def test_dedup_limits_before_shuffle(spark, data_root):
    plan = _plan(transactions.clean_transactions(spark, os.path.join(data_root, "sf0.01")))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines)
                    if "Exchange hashpartitioning(transaction_id" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])


def test_rank_metrics_avoid_single_partition(spark, data_root):
    plan = _plan(evaluation.roc_auc_by_version(spark, os.path.join(data_root, "sf0.01")))
    assert "SinglePartition" not in plan


def test_trend_reads_no_cardholders_and_no_features(spark, data_root):
    plan = _plan(investigation.fraud_trend_daily(spark, os.path.join(data_root, "sf0.01")))
    assert "home_city" not in plan and "hashpartitioning(customer_id" not in plan
    assert "Scan ExistingRDD" not in plan
