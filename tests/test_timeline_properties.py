"""The bucketed customer timeline equals a brute-force evaluation of its definition."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwatch.operators.timeline import customer_timeline

BASE = dt.datetime(2026, 9, 1)
FRAMES = (("24h", 86400), ("1month", 30 * 86400))

# Offsets (seconds) chosen to land on and around frame and bucket edges.
EDGES = [0, 1, 299, 300, 301, 3599, 3600, 86399, 86400, 86401, 2591999, 2592000, 2592001]

row = st.tuples(
    st.sampled_from(["a", "b", "7"]),
    st.one_of(st.sampled_from(EDGES), st.integers(0, 40 * 86400)),
    st.integers(0, 999_999),
    st.integers(1, 100_000),
)


def _brute(rows):
    out = {}
    for tid, cust, ts, cents in rows:
        s = int(ts.timestamp())
        mine = [(t2, ts2, c2) for t2, cu2, ts2, c2 in rows if cu2 == cust]
        earlier = [(ts2, t2) for t2, ts2, _ in mine if (ts2, t2) < (ts, tid)]
        prev = max(earlier)[0] if earlier else None
        frames = {}
        for name, length in FRAMES:
            inside = [c2 for t2, ts2, c2 in mine if s - length <= int(ts2.timestamp()) <= s]
            frames[name] = (len(inside), sum(inside))
        out[tid] = (prev, frames)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25), st.sampled_from([3600, 7200, 43200, 86400]))
def test_timeline_matches_brute_force(spark, raw, bucket_seconds):
    rows = []
    for i, (cust, offset, micros, cents) in enumerate(raw):
        ts = BASE + dt.timedelta(seconds=offset, microseconds=micros if i % 3 else 0)
        rows.append((f"t{i:03d}", cust, ts, cents))
    df = spark.createDataFrame(
        [(tid, cust, ts, cents / 100.0) for tid, cust, ts, cents in rows],
        "transaction_id string, customer_id string, timestamp timestamp, amount double")
    got = {r["transaction_id"]: r for r in
           customer_timeline(df, FRAMES, bucket_seconds=bucket_seconds).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for tid, (prev, frames) in want.items():
        r = got[tid]
        expect_prev = None if prev is None else int(
            (prev - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        assert r["prev_micros"] == expect_prev, tid
        for name, (count, cents) in frames.items():
            assert r[f"frame_count_{name}"] == count, (tid, name)
            assert r[f"frame_total_{name}"] == Decimal(cents) / 100, (tid, name)
