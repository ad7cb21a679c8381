"""Approximate summaries stay within their stated error bounds of the exact values."""

import math
import os

from cardwatch.operators.scores import latest_scores
from cardwatch.plans import evaluation, transactions
from cardwatch.sources import tables


def _rank_ok(values, v, q, tolerance):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance * n


def test_amount_quantiles_within_rank_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    clean = transactions.clean_transactions(spark, folder).toPandas()
    for r in transactions.approx_amount_quantiles_by_merchant(spark, folder).collect():
        group = clean[clean["merchant_category"].isna()] if r["merchant_category"] is None \
            else clean[clean["merchant_category"] == r["merchant_category"]]
        amounts = group["amount"].tolist()
        assert r["transactions"] == len(amounts)
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert _rank_ok(amounts, r[name], q, 0.01), (r["merchant_category"], name)


def test_score_percentiles_within_rank_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    latest = latest_scores(tables.model_scores(spark, folder)).toPandas()
    for r in evaluation.approx_score_percentiles_by_version(spark, folder).collect():
        mine = latest[latest["model_version"] == r["model_version"]]
        probs = mine["fraud_probability"].tolist()
        assert r["scored"] == len(probs)
        flagged = (mine["fraud_probability"] >= mine["threshold_used"]).mean()
        assert abs(r["flag_rate"] - flagged) < 1e-12
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99), ("p999", 0.999)]:
            assert _rank_ok(probs, r[name], q, 0.001), (r["model_version"], name)


def test_distinct_customers_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    clean = transactions.clean_transactions(spark, folder).toPandas()
    clean["event_date"] = clean["timestamp"].dt.date
    exact = clean.groupby("event_date").agg(n=("customer_id", "size"),
                                            d=("customer_id", "nunique"))
    for r in transactions.approx_distinct_customers_daily(spark, folder).collect():
        row = exact.loc[r["event_date"]]
        assert r["transactions"] == row["n"]
        assert r["approx_customers"] >= 1
        assert abs(r["approx_customers"] - row["d"]) <= 0.05 * row["d"]
