"""Golden cases on small hand-built inputs: cleaning, frames and ties, thresholds."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import cleaning, features, metrics
from cardwatch.sources.tables import CARDHOLDERS, PAYMENT_MESSAGES


def _messages(spark, payloads):
    base = dt.datetime(2026, 9, 1, 12, 0, 0)
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p if isinstance(p, str) else json.dumps(p)).encode()
        rows.append((b"k", value, "t", 0, i, base + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, PAYMENT_MESSAGES)


def _payload(tid, ts="2024-01-06 22:00:00", cust="1", amount=10.0, **extra):
    p = {"transaction_id": tid, "timestamp": ts, "customer_id": cust, "amount": amount,
         "merchant_category": "Grocery", "device_type": "Mobile", "transaction_city": "Boston",
         "latitude": 42.36, "longitude": -71.06}
    p.update(extra)
    return p


def test_cleaning_rules(spark):
    payloads = [
        "", '{"transaction_id": "x1", "amount"', '[{"transaction_id": "x2"}]', None,
        _payload("a0", amount=0), _payload("a1", amount=-1), _payload("a2", amount=None),
        _payload("a3", amount="12.5"), '{"transaction_id": "a4", "timestamp": "2024-01-06 22:00:00",'
        ' "customer_id": "1", "amount": NaN}',
        _payload("t1", ts="12:30:00"), _payload("t2", ts="2024-02-30 00:00:00"),
        _payload("t3", ts="1704067200"), _payload("t4", ts="2024-01-06T22:00:00+02:00"),
        _payload(7, cust=7), _payload(" a ", ts="2024-01-06 22:00:00"),
        _payload("a", ts="2024-01-06 22:01:00"),
        _payload("b", ts="2024-01-06 22:00:00", amount=5.0),
        _payload("b", ts="2024-01-06 22:05:00", amount=-1),
        _payload("   "), _payload("c", cust=" 1"), _payload("d", cust=None),
        _payload("e", unknown={"nested": [1, 2]}),
    ]
    out = {r["transaction_id"]: r for r in
           cleaning.clean_transactions(_messages(spark, payloads)).collect()}
    assert set(out) == {"t4", "7", "a", "b", "", "c", "e"}
    assert out["t4"]["timestamp"] == dt.datetime(2024, 1, 6, 20, 0, 0)
    assert out["7"]["customer_id"] == "7"
    assert out["a"]["timestamp"] == dt.datetime(2024, 1, 6, 22, 1, 0)
    assert out["b"]["amount"] == 5.0
    assert out["c"]["customer_id"] == " 1"


def test_validation_outcomes_cover_every_record(spark):
    payloads = ["", _payload(None), _payload("x", ts="junk"), _payload("y", amount=0),
                _payload("z", cust=None), _payload("ok"), _payload("ok")]
    checked = cleaning.with_outcome(cleaning.parse_payload(_messages(spark, payloads)))
    got = sorted(r["outcome"] for r in checked.collect())
    assert got == sorted(["not_json", "missing_transaction_id", "bad_timestamp", "bad_amount",
                          "missing_customer_id", "valid", "valid"])


# One customer with a limit of 1000: gap, 24h and 30d frames, ties broken by id.
FRAME_ROWS = [
    ("t1", "2024-01-06 22:00:00", 10.0), ("t2", "2024-01-06 22:05:00", 10.0),
    ("t3", "2024-01-06 22:10:01", 10.0), ("t4", "2024-01-07 22:00:00", 970.0),
    ("t5", "2024-01-07 22:00:01", 500.0), ("t6", "2024-02-05 22:00:00", 1.0),
    ("t7", "2024-02-05 22:00:01", 2.0), ("t8", "2024-02-05 22:00:01", 4.0),
]
EXPECTED_TRAILING = {  # gap, rapid, count24, total24, total30, over_limit, unusual
    "t1": (None, 0, 1, 10, 10, 0, 0), "t2": (300, 1, 2, 20, 20, 0, 0),
    "t3": (301, 0, 3, 30, 30, 0, 0), "t4": (85799, 0, 4, 1000, 1000, 0, 1),
    "t5": (1, 1, 4, 1490, 1500, 1, 0), "t6": (2505599, 0, 1, 1, 1501, 1, 0),
    "t7": (1, 1, 3, 7, 1497, 1, 0), "t8": (0, 1, 3, 7, 1497, 1, 0),
}


def _frame_inputs(spark):
    txns = spark.createDataFrame(
        [(tid, dt.datetime.fromisoformat(ts), "1", amt, "Grocery", "Mobile", "Boston", 42.0, -71.0)
         for tid, ts, amt in FRAME_ROWS],
        "transaction_id string, timestamp timestamp, customer_id string, amount double, "
        "merchant_category string, device_type string, transaction_city string, "
        "latitude double, longitude double")
    holders = spark.createDataFrame([("1", 30, "Boston", 42.0, -71.0, 1000, 5)], CARDHOLDERS)
    return txns, holders


@pytest.mark.parametrize("bucket_seconds", [3600, 86400, 43200])
def test_trailing_frames(spark, bucket_seconds):
    txns, holders = _frame_inputs(spark)
    rows = features.serving_features(txns, holders, bucket_seconds=bucket_seconds).collect()
    for r in rows:
        want = EXPECTED_TRAILING[r["transaction_id"]]
        got = (r["time_diff_from_last_txn"], r["is_rapid_txn"], r["customer_txn_count_24h"],
               r["customer_total_amount_24h"], r["customer_total_amount_1month"],
               r["exceeds_monthly_limit"], r["is_unusual_spending"])
        assert got == want, r["transaction_id"]
    t1 = [r for r in rows if r["transaction_id"] == "t1"][0]
    assert t1["weekday"] == 7 and t1["is_weekend"] == 1 and t1["is_night_txn"] == 1


def test_lifetime_profile(spark):
    txns, holders = _frame_inputs(spark)
    labelled = txns.select(
        "transaction_id", "customer_id",
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"), "amount",
        "merchant_category", "device_type", "transaction_city",
        F.col("latitude").alias("txn_lat"), F.col("longitude").alias("txn_lon"),
        F.lit(0).alias("is_fraud"))
    rows = {r["transaction_id"]: r for r in
            features.training_features(labelled, holders, profile="lifetime").collect()}
    for r in rows.values():
        assert r["customer_txn_count_24h"] == 8
        assert r["customer_total_amount_24h"] == 1507
        assert r["customer_total_amount_1month"] == 1507
        assert r["customer_avg_amount_24h"] == pytest.approx(188.375)
    assert rows["t1"]["time_diff_from_last_txn"] == 0 and rows["t1"]["is_rapid_txn"] == 0
    assert rows["t1"]["weekday"] == 5


def test_unknown_customer_keeps_row_with_zero_flags(spark):
    txns, holders = _frame_inputs(spark)
    other = holders.withColumn("customer_id", F.lit("2"))
    rows = features.serving_features(txns, other).collect()
    assert len(rows) == 8
    for r in rows:
        assert r["customer_age"] is None and r["risk_amount_interaction"] is None
        assert r["exceeds_monthly_limit"] == 0 and r["is_young_customer"] == 0


# Positives 0.9, 0.7, 0.6, 0.5, 0.25; negatives 0.8, 0.5, 0.3, 0.2, 0.1.
SCORES = [(1, 0.9), (1, 0.7), (1, 0.6), (1, 0.5), (1, 0.25),
          (0, 0.8), (0, 0.5), (0, 0.3), (0, 0.2), (0, 0.1)]


def _scores(spark):
    return spark.createDataFrame([("m", y, s) for y, s in SCORES],
                                 "model_version string, is_fraud int, fraud_probability double")


def test_threshold_sweep_and_selection(spark):
    df = _scores(spark)
    sweep = {r["threshold"]: r for r in metrics.threshold_sweep(df, ["model_version"]).collect()}
    assert len(sweep) == 11
    assert (sweep[0.2]["true_positives"], sweep[0.2]["false_positives"]) == (5, 4)
    assert sweep[0.25]["f1_score"] == pytest.approx(0.7692, abs=1e-4)
    assert sweep[0.35]["f1_score"] == pytest.approx(0.7273, abs=1e-4)
    assert sweep[0.7]["f1_score"] == pytest.approx(0.5)
    sweep_df = metrics.threshold_sweep(df, ["model_version"])
    pick = lambda **kw: metrics.select_threshold(sweep_df, ["model_version"], **kw).first()
    assert pick()["threshold"] == 0.25
    assert pick(min_precision=0.65)["threshold"] == 0.35
    chosen = pick(min_precision=0.90)
    assert chosen["threshold"] == 0.25 and chosen["feasible"] is False


def test_roc_and_pr_area(spark):
    df = _scores(spark)
    roc = metrics.roc_auc(df, ["model_version"]).first()
    assert roc["roc_auc"] == pytest.approx(0.74)
    assert (roc["positives"], roc["negatives"]) == (5, 5)
    binned = metrics.roc_auc_binned(df, ["model_version"]).first()
    assert abs(binned["roc_auc"] - 0.74) <= 0.005
    # Brute force over distinct thresholds, highest first.
    pts = []
    for s in sorted({x for _, x in SCORES}, reverse=True):
        tp = sum(1 for y, x in SCORES if x >= s and y == 1)
        fp = sum(1 for y, x in SCORES if x >= s and y == 0)
        pts.append((tp / 5, tp / (tp + fp)))
    area, prev = 0.0, (0.0, pts[0][1])
    for r, p in pts:
        area += (r - prev[0]) * (p + prev[1]) / 2
        prev = (r, p)
    assert metrics.pr_auc(df, ["model_version"]).first()["pr_auc"] == pytest.approx(area)


def test_one_class_metrics_are_defined(spark):
    df = spark.createDataFrame([("m", 0, 0.3), ("m", 0, 0.6)],
                               "model_version string, is_fraud int, fraud_probability double")
    assert metrics.roc_auc(df, ["model_version"]).first()["roc_auc"] is None
    assert metrics.pr_auc(df, ["model_version"]).first()["pr_auc"] is None
    sweep = metrics.threshold_sweep(df, ["model_version"]).collect()
    assert all(r["precision"] == 0.0 and r["recall"] == 0.0 for r in sweep)


def test_haversine_nulls_and_known_distance(spark):
    from cardwatch.functions.columns import haversine_km
    df = spark.createDataFrame([(42.3601, -71.0589, 40.7128, -74.0060), (None, -71.0, 40.0, -74.0),
                                (0.0, 0.0, 0.0, 0.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"),
                                                F.col("d"))).collect()]
    assert got[0] == pytest.approx(306.1, abs=0.5)
    assert got[1] is None and got[2] == 0.0


def test_global_row_number_is_a_permutation(spark):
    from cardwatch.operators.ranking import global_row_number
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("k"),
                                  F.lit("x" * 50).alias("wide")).repartition(13)
    numbered = global_row_number(df, [F.col("k").asc()], "pos")
    rows = numbered.select("k", "pos").collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, 5001))
    assert all(a["k"] < b["k"] for a, b in zip(sorted(rows, key=lambda r: r["pos"]),
                                                sorted(rows, key=lambda r: r["pos"])[1:]))
    assert numbered.where(F.col("pos") > 4000).count() == 1000


def test_read_evolving_fills_absent_columns(spark):
    import os
    import tempfile

    from cardwatch.sources.tables import read_evolving
    folder = tempfile.mkdtemp(prefix="evolving-")
    old, new = os.path.join(folder, "batch=1"), os.path.join(folder, "batch=2")
    spark.createDataFrame([("a", 1.0)], "transaction_id string, amount double").write.parquet(old)
    spark.createDataFrame([("b", 2.0, "web")],
                          "transaction_id string, amount double, channel string").write.parquet(new)
    rows = {r["transaction_id"]: r for r in read_evolving(spark, [old, new]).collect()}
    assert rows["a"]["channel"] is None and rows["b"]["channel"] == "web"


def test_read_evolving_takes_changed_types_in_any_order(spark, tmp_path):
    from cardwatch.sources.tables import read_evolving
    frames = ["SELECT 'a' id, '2026-01-02 03:04:05.000006' at, 1 n",
              "SELECT 2.5D n, timestamp'2026-01-03' at, 'b' id", "SELECT 'c' id, 7L n, 'new' extra"]
    paths = [str(tmp_path / f"batch={i}") for i in range(3)]
    for path, query in zip(paths, frames):
        spark.sql(query).write.parquet(path)
    columns = ["id", "n", "at"]
    two = [read_evolving(spark, p, str(tmp_path)).select("batch", *columns) for p in (paths[:2], paths[1::-1])]
    three = read_evolving(spark, paths[::-1], str(tmp_path))
    rows = [[tuple(r) for r in df.orderBy("id").collect()] for df in (*two, three.select("batch", *columns))]
    assert rows[0] == rows[1] == rows[2][:2] and rows[2][2][:3] == (2, "c", 7.0)
    assert rows[0][0][3].microsecond == 6 and [r["extra"] for r in three.orderBy("id").collect()] == [None, None, "new"]
