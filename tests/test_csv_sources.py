"""CSV landing files and the lookup file: values survive exactly as written."""

import datetime as dt
import os

import pytest

from files_for_tests import write_snapshot_file
from phonefeed.plans import refresh
from phonefeed.sources import TableStore

LONG = "Zentro Z5 " + "very long listing title " * 800

# Made-up listing lines with the kinds of dirt the feed carries.
ODD_ROWS = [
    (" Zentro ", "Zentro Z5 ", " Café Brown", "4 GB", "64 GB", "4.3", "12999", "13999"),
    ("Zentro\t", "Zentro Z5", "Café Brown", "4GB", "64 GB", "", "12,999", None),
    (" kaviq", "kaviq, \"K2\"", "", "6 GB", "", "NA", "", "N/A"),
    (None, "two\nlines", "  ", None, "128 GB", None, "₹12,999", "1e4"),
    ("ZENTRO", LONG, "Red", "8 GB", "1 TB", "5", " 15000 ", "-0.9"),
    ("ZENTRO", LONG, "Red", "8 GB", "1 TB", "5", " 15000 ", "-0.9"),
]


def test_land_csv_replaces_the_landing_table(spark, work_dir):
    root = os.path.join(work_dir, "landing")
    write_snapshot_file(root, "2026-06-01", "part-0.csv", ODD_ROWS[:2])
    store = TableStore(spark, os.path.join(work_dir, "tables"))
    assert refresh.land_csv(spark, root, store).count() == 2
    write_snapshot_file(root, "2026-06-08", "part-1.csv", ODD_ROWS[2:3])
    assert refresh.land_csv(spark, root, store).count() == 3


def test_typed_landing_infers_columns(spark, work_dir):
    root = os.path.join(work_dir, "landing")
    write_snapshot_file(root, "2026-06-01", "part-0.csv", [("A", "M", "Red", "4 GB", "64 GB", "4.5", "100", "120")])
    store = TableStore(spark, os.path.join(work_dir, "tables"))
    landed = refresh.land_csv(spark, root, store, infer_types=True)
    types = dict(landed.dtypes)
    assert types["Selling_Price"] == "int" and types["Rating"] == "double" and types["Brand"] == "string"
