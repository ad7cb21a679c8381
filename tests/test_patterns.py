"""Risky trait combinations against a plain search over all subsets."""

import os
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from cardwatch.operators.patterns import risky_patterns
from cardwatch.plans import transactions


def searched(rows, share, lift):
    """Every pattern that qualifies, with its rows and positives."""
    total, bad = Counter(), Counter()
    for traits, positive in rows:
        for size in range(1, len(traits) + 1):
            for pattern in combinations(sorted(traits), size):
                total[pattern] += 1
                bad[pattern] += positive
    frauds = sum(positive for _, positive in rows)
    rate = {p: Fraction(bad[p], total[p]) for p in total}
    return {" & ".join(p): (len(p), total[p], bad[p]) for p in total
            if frauds and total[p] >= Fraction(share) * len(rows) and rate[p] >= Fraction(lift) * frauds / len(rows)
            and all(rate[p] > rate[part] for size in range(1, len(p)) for part in combinations(p, size))}


@pytest.mark.parametrize("scale, share, lift", [("sf0.01", "0.005", "2"), ("sf0.01", "0.02", "1.2"), ("odd", "0.005", "2")])
def test_patterns_match_a_plain_search(spark, data_root, scale, share, lift):
    folder = os.path.join(data_root, scale)
    rows = []
    for r in transactions.training_features_trailing(spark, folder).collect():
        traits = [f"{n}={r[n]}" for n in ("merchant_category", "device_type") if r[n] is not None]
        traits += [n for n in transactions.TRAIT_FLAGS if r[n] == 1]
        here, home = r["transaction_city"], r["customer_home_city"]
        if here is not None and home is not None and here.strip(" ").lower() != home.strip(" ").lower():
            traits.append("away_from_home")
        rows.append((traits, r["is_fraud"] == 1))
    found = {r["pattern"]: (r["traits"], r["rows"], r["frauds"])
             for r in transactions.fraud_patterns(spark, folder, share, lift).collect()}
    assert found == searched(rows, share, lift)
    assert found or scale == "odd"


def test_no_patterns_without_positives(spark):
    rows = spark.createDataFrame([(["a", "b"], False), ([], False)], "traits array<string>, positive boolean")
    assert risky_patterns(rows, "0.1", "1").count() == risky_patterns(rows.limit(0), "0.1", "1").count() == 0
