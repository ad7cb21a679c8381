"""Impossible travel against a brute-force pandas version of the same definition."""

import math
import os

from cardwatch.plans import transactions


def _haversine(a, b, c, d):
    p = math.pi / 180
    h = (math.sin((c - a) * p / 2) ** 2
         + math.cos(a * p) * math.cos(c * p) * math.sin((d - b) * p / 2) ** 2)
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_impossible_travel_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["transaction_id"]: r for r in transactions.impossible_travel(spark, folder).collect()}
    clean = transactions.clean_transactions(spark, folder).toPandas()
    clean = clean.sort_values(["customer_id", "timestamp", "transaction_id"])
    want = {}
    for _, rows in clean.groupby("customer_id", sort=False):
        prev = None
        for r in rows.itertuples():
            if prev is not None and None not in (r.latitude, prev.latitude) and not (
                    math.isnan(r.latitude) or math.isnan(prev.latitude)
                    or math.isnan(r.longitude) or math.isnan(prev.longitude)):
                dist = _haversine(prev.latitude, prev.longitude, r.latitude, r.longitude)
                gap = (r.timestamp - prev.timestamp).total_seconds()
                if dist >= 100 and (gap == 0 or dist / (gap / 3600) > 900):
                    want[r.transaction_id] = (prev.transaction_id, dist)
            prev = r
    assert set(got) == set(want)
    for tid, (prev_id, dist) in want.items():
        assert got[tid]["previous_transaction_id"] == prev_id
        assert abs(got[tid]["distance_km"] - dist) < 1e-6


def test_new_device_transactions_brute_force(spark, data_root):
    import datetime as dt

    from cardwatch.plans import investigation
    folder = os.path.join(data_root, "sf0.01")
    got = {r["transaction_id"]: r for r in
           investigation.new_device_transactions(spark, folder).collect()}
    rows = investigation.investigation_view(spark, folder).select(
        "transaction_id", "customer_id", "timestamp", "device_type").toPandas()
    rows = rows.sort_values(["customer_id", "timestamp", "transaction_id"])
    want = {}
    for _, history in rows.groupby("customer_id", sort=False):
        last_use = {}
        seen_any = False
        for r in history.itertuples():
            if r.device_type is not None and seen_any:
                prev = last_use.get(r.device_type)
                if prev is None or r.timestamp - prev > dt.timedelta(days=30):
                    want[r.transaction_id] = prev
            if r.device_type is not None:
                last_use[r.device_type] = r.timestamp
            seen_any = True
    assert set(got) == set(want)
    for tid, prev in want.items():
        got_prev = got[tid]["last_device_use"]
        assert (got_prev is None and prev is None) or got_prev == prev.to_pydatetime()


def test_drill_down_filters_and_pages(spark, data_root):
    from cardwatch.plans import investigation
    folder = os.path.join(data_root, "sf0.01")
    view = investigation.investigation_view(spark, folder).toPandas()
    customer = view["customer_id"].value_counts().index[0]
    mine = view[(view["customer_id"] == customer) & (view["amount"] >= 20.0)]
    mine = mine.sort_values(["timestamp", "transaction_id"], ascending=[False, True])
    page = investigation.drill_down_page(spark, folder, customer_id=customer, min_amount=20.0,
                                         flagged_only=False, page=1, page_size=7).collect()
    expected = mine.iloc[7:14]["transaction_id"].tolist()
    assert [r["transaction_id"] for r in sorted(page, key=lambda r: r["position"])] == expected
    assert [r["position"] for r in sorted(page, key=lambda r: r["position"])] == list(
        range(7, 7 + len(expected)))
    past_end = investigation.drill_down_page(spark, folder, customer_id=customer,
                                             flagged_only=False, page=10_000).count()
    assert past_end == 0


def test_transactions_in_range_ranges(spark, data_root):
    import datetime as dt

    from cardwatch.plans import investigation
    folder = os.path.join(data_root, "sf0.01")
    view = investigation.investigation_view(spark, folder).select(
        "transaction_id", "timestamp").toPandas()
    as_of = view["timestamp"].max()
    checks = {
        "today": (view["timestamp"] <= as_of) & (view["timestamp"].dt.date == as_of.date()),
        "30d": (view["timestamp"] <= as_of) & (view["timestamp"] > as_of - dt.timedelta(days=30)),
        "all": view["timestamp"].notna() | view["timestamp"].isna(),
    }
    for name, mask in checks.items():
        got = {r[0] for r in investigation.transactions_in_range(spark, folder, name)
               .select("transaction_id").collect()}
        assert got == set(view[mask]["transaction_id"]), name
