"""The twelve-row hand fixture: each row pins one behaviour of cleaning, enrichment and the report."""

import pytest

from phonefeed.operators import cleaning, enrich, report

LANDING = [
    ("Acme", "A1", "Black", "4 GB", "64 GB", "x", "10000", "12000"),  # base row
    ("Acme", "A1", "Black", "4 GB", "64 GB", "x", "10000", "12000"),  # exact copy: removed
    (" Acme ", "A1 ", " Black", "4 GB", "64 GB", "x", "10000", "12000"),  # padded copy: survives
    ("Acme", "A1", "Black", "4 GB", "64 GB", "y", "10000", "12000"),  # differs in Extra: survives
    ("Bolt", "B1", None, "8 GB", "128 GB", "x", "30000.99", "35000"),  # price truncates
    ("Bolt", "B2", "Blue", None, "128 GB", "x", "99000", "99000"),  # no Memory: removed
    ("Bolt", "B3", "Blue", "8 GB", None, "x", "98000", "98000"),  # no Storage: removed
    ("Core", "C1", "  ", " 6 GB", "256 GB", "x", "30000", None),  # ties for top, Memory stays padded
    ("Core", "C2", "Red", "6 GB", "256 GB", "x", "12,999", "N/A"),  # prices become NULL, row stays
    ("Core", "C3", "Red", "6 GB", "64 GB", "x", "18000", "18000"),  # equals the mean
    ("acme", "A2", "Red", "4 GB", "64 GB", "x", "80000", "80000"),  # wrong case: lost in the join
    (None, "N1", "Red", "4 GB", "64 GB", "x", "70000", "70000"),  # NULL key: lost in the join
]
SPECS = [
    ("Acme", "ShopOne", "AcmeOS"),
    ("Bolt", "Shopone", "Stock"),  # spelling variant is preserved
    ("Core", "ShopTwo", "Stock"),
    ("Dune", "ShopTwo", "DuneUI"),  # matches no listing
]
SCHEMA = "Brand string, Model string, Color string, Memory string, Storage string, Extra string, Selling_Price string, Original_Price string"


@pytest.fixture
def landing(spark):
    return spark.createDataFrame(LANDING, SCHEMA)


@pytest.fixture
def specs(spark):
    return spark.createDataFrame(SPECS, "Brand1 string, Best_Place_to_Buy string, OS_Type string")


def test_staging(landing):
    staging = cleaning.clean_listings(landing)
    assert staging.columns == ["Brand", "Model", "Color", "Memory", "Storage", "Selling_Price", "Original_Price"]
    rows = staging.collect()
    assert len(rows) == 9
    assert sorted(r["Selling_Price"] for r in rows if r["Model"] == "B1") == [30000]
    padded = [r for r in rows if r["Model"] == "C1"][0]
    assert padded["Color"] == "" and padded["Memory"] == " 6 GB"
    assert [tuple(r) for r in rows if r["Model"] == "C2"] == [("Core", "C2", "Red", "6 GB", "256 GB", None, None)]


def test_enrich_and_report(landing, specs):
    enriched = enrich.enrich_listings(cleaning.clean_listings(landing), specs)
    assert enriched.count() == 7
    assert report.mean_price(enriched).first()["mean_price"] == 18000.0
    consume = report.premium_report(enriched)
    assert sorted(r["Model"] for r in consume.collect()) == ["B1", "C1"]
    assert [tuple(r) for r in report.top_item(consume).collect()] == [("Bolt", "B1", 30000)]
    bolt = [r for r in enriched.collect() if r["Brand"] == "Bolt"][0]
    assert bolt["Best_Place_to_Buy"] == "Shopone"


def test_lookup_key_may_be_brand(landing, specs):
    by_brand = specs.withColumnRenamed("Brand1", "Brand")
    a = enrich.enrich_listings(cleaning.clean_listings(landing), specs).collect()
    b = enrich.enrich_listings(cleaning.clean_listings(landing), by_brand).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_repeated_lookup_key_doubles_rows(landing, specs, spark):
    doubled = specs.unionByName(spark.createDataFrame([("Core", "Other", "Stock")], specs.schema))
    staging = cleaning.clean_listings(landing)
    assert enrich.enrich_listings(staging, doubled).count() == 7 + 3


def test_empty_and_unpriced_inputs(spark, specs):
    empty = spark.createDataFrame([], SCHEMA)
    enriched = enrich.enrich_listings(cleaning.clean_listings(empty), specs)
    assert report.mean_price(enriched).first()["mean_price"] is None
    assert report.mean_price(enriched).first()["priced_rows"] == 0
    assert report.premium_report(enriched).count() == 0
    assert report.top_item(report.premium_report(enriched)).count() == 0
    same = spark.createDataFrame([("Acme", "A", "x", "1", "2", "x", "5", "5"), ("Acme", "B", "x", "1", "2", "x", "5", "5")], SCHEMA)
    assert report.premium_report(enrich.enrich_listings(cleaning.clean_listings(same), specs)).count() == 0
