"""Pages and date ranges of the dashboard, near the top and far down."""

import os
from datetime import timedelta

from cardwatch.plans import investigation


def test_deep_pages_continue_the_list(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")

    def pages(numbers):
        return [tuple(r) for p in numbers for r in investigation.drill_down_page(
            spark, folder, flagged_only=False, page=p, page_size=40).orderBy("position").collect()]

    near = pages(range(3))
    monkeypatch.setattr(investigation, "TOP_ROWS", 40)
    assert pages(range(3)) == near and [r[0] for r in near] == list(range(120))
    assert pages([10 ** 6]) == []


def test_date_ranges_count_back_from_the_latest_transaction(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    every = investigation.transactions_in_range(spark, folder, "all").toPandas()
    last = every["timestamp"].max()
    wanted = {"today": every["timestamp"].dt.date == last.date(), "7d": every["timestamp"] > last - timedelta(days=7),
              "30d": every["timestamp"] > last - timedelta(days=30)}
    for name, kept in wanted.items():
        found = investigation.transactions_in_range(spark, folder, name).toPandas()
        assert set(found["transaction_id"]) == set(every[kept]["transaction_id"]) and len(found) == kept.sum() > 0
