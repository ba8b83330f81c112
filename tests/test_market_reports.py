"""Market reports on small rows made up for the tests: ties, gaps, late files and odd spellings."""

import datetime as dt
import random

import pytest

from phonefeed.operators import history, offers, replay, value
from phonefeed.plans import refresh
from phonefeed.sources.store import TableStore

STAGING = "snapshot_date date, Brand string, Model string, Color string, Memory string, Storage string, Selling_Price int, Original_Price int"
OFFERS = "offer_id long, snapshot_date date, Retailer string, Brand string, Model string, Color string, Memory string, Storage string, Selling_Price string"
LANDED = "source_file string, snapshot_date date, landed_at timestamp, Brand string, Model string, Color string, Memory string, Storage string, Rating string, Selling_Price string, Original_Price string"
WEEK = [dt.date(2026, 6, day) for day in (1, 8, 15, 22)]


def test_sizes_are_read_in_any_unit_and_spelling(spark):
    texts = ["6 GB", " 512\tmb ", "1TB", "999999 TB", "", "NA", "1000000 MB", "4 GB\n", "Expandable Upto 256 GB", None, "06gb"]
    rows = spark.createDataFrame([(t,) for t in texts], "Memory string").select(value.size_in_mb("Memory")).collect()
    assert [r[0] for r in rows] == [6144, 512, 1 << 20, 999999 << 20, None, None, None, None, None, None, 6144]


@pytest.mark.parametrize("seed", range(3))
def test_unbeaten_listings_equal_comparing_every_two(spark, seed):
    pick = random.Random(seed)
    sizes = ["0 MB", "512 MB", "1 GB", "3 GB", "4 GB", "6 GB", "1 TB", "999999 TB"]
    rows = [(WEEK[0], "b", str(i), None, pick.choice(sizes), pick.choice(sizes), pick.randint(1, 9), None) for i in range(60)]
    rows += rows[:10]
    sized = value.with_sizes(spark.createDataFrame(rows, STAGING)).cache()
    found = sorted(r["Model"] for r in value.best_value(sized).collect())
    all_rows = [(r["Selling_Price"], -r["memory_mb"], -r["storage_mb"], r["Model"]) for r in sized.collect()]
    best = [a[3] for a in all_rows if not any(b[:3] != a[:3] and all(x <= y for x, y in zip(b[:3], a[:3])) for b in all_rows)]
    assert found == sorted(best)


def test_price_index_stays_where_no_listing_matches(spark):
    rows = [
        (WEEK[0], "a", 100), (WEEK[0], "b", 100), (WEEK[0], "b", 300),
        (WEEK[1], "a", 200), (WEEK[1], "b", 50), (WEEK[1], None, 10),
        (WEEK[2], "new", 70), (WEEK[2], "a", 0),
        (WEEK[3], "new", 140), (WEEK[3], "a", 1),
    ]
    staging = spark.createDataFrame([(d, brand, "m", None, "1 GB", "1 GB", price, None) for d, brand, price in rows], STAGING)
    found = [tuple(r) for r in history.price_index(staging).orderBy("snapshot_date").collect()]
    assert [(r[0], r[1]) for r in found] == [(WEEK[0], 0), (WEEK[1], 2), (WEEK[2], 0), (WEEK[3], 1)]
    assert [r[2] for r in found] == [None, pytest.approx(1.0), None, pytest.approx(2.0)]
    assert [r[3] for r in found] == pytest.approx([100.0, 100.0, 100.0, 200.0])


def offer_rows(spark, rows):
    full = [(i, WEEK[0], retailer, brand, model, None, "4 GB", "64 GB", price) for i, (retailer, brand, model, price) in enumerate(rows)]
    return spark.createDataFrame(full, OFFERS)


def test_spelling_and_repeats_of_offers_change_nothing(spark):
    rows = [("CartWay", "A", "x", "100"), ("MegaMart", "A", "x", "90"), ("CartWay", "A", "y", "5"), ("", "A", "x", "1"), (None, "A", "x", "1"), ("Z", "A", "x", "0")]
    changed = [("\tcartway ", "A ", "x", "100.00"), ("CARTWAY", "A", "x", "250"), *rows]
    plain, other = (sorted(map(tuple, offers.retailer_price_gap(offer_rows(spark, r)).collect())) for r in (rows, changed))
    assert plain == other
    assert [r[1:2] + r[6:] for r in plain] == [("x", 2, 90, 100, 10), ("y", 1, 5, 5, 0)]


def test_rebuilt_lookup_replaces_the_stored_one(spark, work_dir):
    store = TableStore(spark, work_dir)
    specs = [("A", "Old", "os"), ("a", "Keep ", None), ("NoOffers", None, "os"), ("Tie", "Old", "os")]
    store.write(spark.createDataFrame(specs, "Brand string, Best_Place_to_Buy string, OS_Type string"), refresh.LOOKUP)
    rows = [("S2", "A", "x", "5"), ("S1", "A", "x", "6"), ("S2", "A", "y", "7"), ("S1", "A", "z", "7"), ("S1", "Other", "x", "1")]
    rows += [("Zed", "Tie", "x", "5"), ("Ann", "Tie", "x", "5")]
    expected = [("A", "s2", "os", 2), ("NoOffers", None, "os", 0), ("Tie", "ann", "os", 1), ("a", "Keep ", None, 0)]
    for _ in range(2):  # rebuilding from the rebuilt lookup gives the same one
        refresh.rebuild_lookup(offer_rows(spark, rows), store)
        assert sorted(map(tuple, store.read(refresh.LOOKUP).collect())) == expected


def test_history_follows_late_files_and_the_moving_mean(spark):
    def at(hour):
        return dt.datetime(2026, 6, 1, hour, tzinfo=dt.timezone.utc)

    def line(file, date, hour, price, brand="A", memory="4 GB"):
        return (file, date, at(hour), brand, "m", None, memory, "64 GB", None, price, None)

    lines = [
        line("0", WEEK[0], 1, "10", memory=None),
        line("1", WEEK[0], 2, "10"), line("1", WEEK[0], 2, "30"), line("1", WEEK[0], 2, "30"),
        line("2", WEEK[1], 3, "7", brand="unknown"),
        line("3", WEEK[0], 4, "999"),
        line("4", WEEK[1], 5, "-5"), line("4", WEEK[1], 5, "x"),
        line("5", WEEK[1], 6, "2147483647"),
    ]
    specs = spark.createDataFrame([("A", "shop", "os")], "Brand string, Best_Place_to_Buy string, OS_Type string")
    rows = replay.published_history(spark.createDataFrame(lines, LANDED), specs).orderBy("landed_at").drop("landed_at").collect()
    assert [tuple(r) for r in rows] == [
        (WEEK[0], 0, None, 0, None),
        (WEEK[0], 2, 20.0, 1, 30),
        (WEEK[1], 0, None, 0, None),
        (WEEK[1], 0, None, 0, None),
        (WEEK[1], 2, -5.0, 0, None),
        (WEEK[1], 3, 1073741821.0, 1, 2147483647),
    ]
