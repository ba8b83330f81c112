"""Gated and withdrawn publications on small rows made up for the tests."""

import datetime as dt

import pytest

from phonefeed.plans import refresh
from phonefeed.sources.store import TableStore

LANDED = "source_file string, snapshot_date date, landed_at timestamp, Brand string, Model string, Color string, Memory string, Storage string, Rating string, Selling_Price string, Original_Price string"
DAYS = [dt.date(2026, 6, day) for day in (1, 8, 15, 22)]


@pytest.fixture
def specs(spark):
    return spark.createDataFrame([("A", "shop", "os")], "Brand string, Best_Place_to_Buy string, OS_Type string")


def landed(spark, files):
    """``files``: name, snapshot and prices of each; a row per price."""
    at = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(name, date, at, "A", f"m{i}", None, "4 GB", "64 GB", None, str(price), None) for name, date, prices in files for i, price in enumerate(prices)]
    return spark.createDataFrame(rows, LANDED)


def prices(published):
    return sorted(r["Selling_Price"] for r in published.collect())


def test_snapshots_are_compared_with_the_last_accepted_one():
    sizes = list(zip("abcdefg", (0, 10, 4, 5, 2, 3, 0)))
    assert [d[2:] for d in refresh.judge_snapshots(sizes)] == [
        (False, None), (True, "b"), (False, "b"), (True, "d"), (False, "d"), (True, "f"), (False, "f"),
    ]


def test_rejected_snapshot_keeps_the_last_good_one(spark, specs, work_dir):
    landing = landed(spark, [("1", DAYS[0], [10, 20, 30, 40]), ("2", DAYS[1], [99])])
    store = TableStore(spark, work_dir)
    first = sorted(map(tuple, refresh.gated_refresh(landing, specs, store).collect()))
    assert first == [(DAYS[0], 4, True, DAYS[0], 2), (DAYS[1], 1, False, DAYS[0], 2)]
    assert prices(store.read_released(refresh.CONSUME)) == [30, 40]
    path = store.current_path(refresh.CONSUME)
    assert sorted(map(tuple, refresh.gated_refresh(landing, specs, store).collect())) == first
    assert store.current_path(refresh.CONSUME) == path  # nothing was replaced


def test_withdrawn_files_leave_no_trace(spark, specs, work_dir):
    landing = landed(spark, [("old", DAYS[0], [1, 3]), ("good", DAYS[1], [10, 20, 30]), ("faulty", DAYS[1], [1000])])
    store = TableStore(spark, work_dir)
    assert prices(refresh.listing_refresh(landing, specs, store)) == [1000]
    assert prices(refresh.withdraw_file(landing, specs, store, "faulty")) == [30]
    version = store.current_path(refresh.LANDING)
    for name in ("faulty", "never landed"):
        assert prices(refresh.withdraw_file(landing, specs, store, name)) == [30]
    assert store.current_path(refresh.LANDING) == version
    assert prices(refresh.withdraw_file(landing, specs, store, "good")) == [3]
    assert prices(refresh.withdraw_file(landing, specs, store, "old")) == []
