"""Payload parsing with extra keys against a brute-force json parse of every record."""

import json
import math
import os

import pyarrow.parquet as pq

from cardwatch.operators.cleaning import PAYLOAD_FIELDS
from cardwatch.plans import transactions


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def test_parse_payload_evolving_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r["partition"], r["offset"], i): r for i, r in enumerate(
        transactions.parse_payload_evolving(spark, folder).orderBy("partition", "offset").collect())}
    table = pq.read_table(os.path.join(folder, "payment_messages.parquet")).to_pydict()
    want = []
    for part, off, value in zip(table["partition"], table["offset"], table["value"]):
        if value is None:
            continue
        try:
            obj = json.loads(value.decode("utf-8"))
        except ValueError:
            continue
        if isinstance(obj, dict):
            want.append((part, off, obj))
    assert len(got) == len(want)
    by_record = {}
    for r in got.values():
        by_record.setdefault((r["partition"], r["offset"]), []).append(r)
    for part, off, obj in want:
        candidates = by_record[(part, off)]
        extra = {k: _text(v) for k, v in obj.items() if k not in PAYLOAD_FIELDS}
        tid = obj.get("transaction_id")
        match = [r for r in candidates
                 if r["transaction_id"] == (None if tid is None else _text(tid))]
        assert match, (part, off)
        r = match[0]
        assert set(r["extra"]) == set(extra)
        for k, v in extra.items():
            if isinstance(obj[k], (int, float)) and not isinstance(obj[k], bool):
                assert float(r["extra"][k]) == float(v) or (math.isnan(float(v)))
            else:
                assert r["extra"][k] == v, (k, r["extra"][k], v)
        amount = obj.get("amount")
        if isinstance(amount, (int, float)) and not isinstance(amount, bool) and not (
                isinstance(amount, float) and math.isnan(amount)):
            assert r["amount"] == float(amount)
        elif not isinstance(amount, (int, float)):
            assert r["amount"] is None
