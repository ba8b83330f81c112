"""Sketches within their bounds, models at their quality levels, product clusters by brute force."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from phonefeed import jobs
from phonefeed.operators import cleaning, clusters, models


@pytest.fixture(scope="module")
def staging_rows(small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listing_rows AS SELECT * FROM read_parquet('{small_dir}/listing_rows.parquet')")
    return con.sql(cleaning.STAGING_ROWS_SQL).fetchall()


def test_distinct_models_within_five_percent(spark, small_dir, staging_rows):
    truth = {}
    for r in staging_rows:
        if r[1] is not None and r[2] is not None:
            truth.setdefault(r[0], set()).add((r[1], r[2]))
    got = {r[0]: r[1] for r in jobs.approx_distinct_models(spark, small_dir).collect()}
    assert set(got) == set(truth)
    for d, pairs in truth.items():
        assert abs(got[d] - len(pairs)) <= 0.05 * len(pairs)


def _rank_ok(values, value, target, tolerance):
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(p - target) <= tolerance for p in positions)


def test_price_quantiles_within_rank_bound(spark, small_dir, staging_rows):
    prices = sorted(r[6] for r in staging_rows if r[6] is not None)
    n = len(prices)
    got = {r[0]: r[1] for r in jobs.approx_price_quantiles(spark, small_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, price in got.items():
        assert _rank_ok(prices, price, math.ceil(q * n), 0.01 * n)


def test_median_by_brand_within_rank_bound(spark, small_dir, staging_rows):
    groups = {}
    for r in staging_rows:
        if r[6] is not None:
            groups.setdefault(r[1], []).append(r[6])
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_median_price_by_brand(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for brand, values in groups.items():
        values.sort()
        count, median = got[brand]
        assert count == len(values)
        assert _rank_ok(values, median, math.ceil(len(values) / 2), max(1, 0.01 * len(values)))


def test_heavy_hitters_bounds(spark, small_dir, staging_rows):
    n = len(staging_rows)
    counts = {}
    for r in staging_rows:
        counts[r[1]] = counts.get(r[1], 0) + 1
    got = {r[0]: r[1] for r in jobs.approx_brand_heavy_hitters(spark, small_dir).collect()}
    for brand, c in counts.items():
        if c >= 0.055 * n:
            assert brand in got
        if c < 0.045 * n:
            assert brand not in got
    for brand, estimate in got.items():
        assert abs(estimate - counts[brand]) <= 0.005 * n


def test_kmeans_is_a_fixed_point(spark, small_dir, staging_rows):
    xs = [math.log10(r[6]) for r in staging_rows if r[6] is not None and r[6] > 0]
    out = sorted(map(tuple, jobs.price_kmeans(spark, small_dir).collect()))
    assert [c for c, _, _ in out] == [0, 1, 2, 3, 4]
    centers = [c for _, c, _ in out]
    assert centers == sorted(centers)
    members = {i: [] for i in range(5)}
    for x in xs:
        best = min(range(5), key=lambda i: (abs(x - centers[i]), i))
        members[best].append(x)
    for cluster, center, size in out:
        assert len(members[cluster]) == size > 0
        assert abs(sum(members[cluster]) / size - center) <= 1e-6
    assert sum(s for _, _, s in out) == len(xs)


def test_kmeans_fills_every_cluster_when_one_price_dominates(spark):
    prices = [999] * 60 + [1000, 1001, 1002, 90000] * 10
    rows = spark.createDataFrame([(p,) for p in prices], "Selling_Price int")
    sizes = [r["size"] for r in models.price_kmeans(rows).orderBy("cluster").collect()]
    assert len(sizes) == 5 and min(sizes) > 0 and sum(sizes) == len(prices)


def test_product_clusters_keep_brackets_that_name_no_colour(spark):
    rows = [("Z", m, "Red", "4 GB", "64 GB") for m in ("Z5 (4G)", "Z5 (5G)", "Z5 (Red) slim phone", "Z5")]
    df = spark.createDataFrame(rows, "Brand string, Model string, Color string, Memory string, Storage string")
    key = {r["Model"]: r["product_key"] for r in clusters.product_clusters(df).collect()}
    assert key["Z5"] == key["Z5 (Red) slim phone"] and len(set(key.values())) == 3
    models_seen = ("Z5 (4G) (Red) slim phone", "Z5 (5G) ( red ) slim", "Z5 (5G)", "Z5")
    rows = [("Z", m, "Red", "4 GB", "64 GB") for m in models_seen]
    key = {r["Model"]: r["product_key"] for r in clusters.product_clusters(spark.createDataFrame(rows, df.schema)).collect()}
    assert key["Z5 (5G) ( red ) slim"] == key["Z5 (5G)"] and len(set(key.values())) == 3


def test_price_model_beats_brand_median_baseline(spark, small_dir):
    predictions, metrics = models.price_model(jobs.staging_rows(spark, small_dir))
    m = metrics.first()
    assert m["test_mae"] <= 0.8 * m["baseline_mae"]
    assert predictions.where(F.col("predicted_price") < 0).count() == 0
    newest = jobs.staging_rows(spark, small_dir).agg(F.max("snapshot_date")).first()[0]
    assert predictions.where(F.col("snapshot_date") != newest).count() == 0


def test_brand_model_accuracy_on_held_out_rows(spark, small_dir):
    predictions, metrics = models.brand_from_model(jobs.staging_rows(spark, small_dir), jobs.tables.brand_specs(spark, small_dir))
    m = metrics.first()
    assert m["holdout_rows"] > 0 and m["holdout_accuracy"] >= 0.95
    brands = {r[0] for r in jobs.tables.brand_specs(spark, small_dir).collect()}
    assert {r[0] for r in predictions.select("predicted_brand").distinct().collect()} <= brands
    assert predictions.where(F.col("Brand").isNotNull()).count() == 0


def test_brand_model_reads_every_word(spark):
    # Made-up listings: "New" precedes models of both brands.
    texts = [("New Zentro Z5", "Zentro"), ("New Orvo 1", "Orvo"), ("New Orvo 2", "Orvo"), ("Zentro Z6", "Zentro")] * 5
    model = models.fit_brand_model(spark.createDataFrame(texts, "Model string, Brand string"))
    rows = spark.createDataFrame([("New Zentro Z9",), ("Unseen",), ("",)], "Model string")
    found = {r["Model"]: r["predicted_brand"] for r in models.predict_brand(model, rows).collect()}
    assert found["New Zentro Z9"] == "Zentro" and len(found) == 3 and None not in found.values()


def test_product_clusters_group_spelling_variants(spark):
    # Made-up spellings of two products.
    rows = [
        ("Zentro", "Zentro Z5", "4 GB", "64 GB"),
        (" zentro\t", "Zentro  Z5 ", "4GB", " 64 GB"),
        ("ZENTRO", "Zentro Z5 (Sky Blue) bright long battery", "4 GB", "64GB"),
        ("Zentro", "Zentro Z6", "4 GB", "64 GB"),
    ]
    df = spark.createDataFrame(
        [("2026-06-01", b, m, "Red", mem, st, 1, 1) for b, m, mem, st in rows],
        "snapshot_date string, Brand string, Model string, Color string, Memory string, Storage string, Selling_Price int, Original_Price int",
    )
    got = {r["Model"]: (r["product_key"], r["cluster_spellings"]) for r in clusters.product_clusters(df).collect()}
    keys = {k for k, _ in got.values()}
    assert len(keys) == 2
    assert got["Zentro Z5"][1] == 3 and got["Zentro Z6"][1] == 1


def test_product_clusters_cover_every_spelling_once(spark, small_dir, staging_rows):
    got = jobs.product_clusters(spark, small_dir).collect()
    spellings = {}
    for r in staging_rows:
        if r[2] is not None:
            key = (r[1], r[2], r[4], r[5])
            spellings[key] = spellings.get(key, 0) + 1
    assert {(r["Brand"], r["Model"], r["Memory"], r["Storage"]): r["row_count"] for r in got} == spellings
    clusters_seen = {}
    for r in got:
        total = clusters_seen.setdefault(r["product_key"], [0, 0, r["cluster_spellings"], r["cluster_rows"]])
        total[0] += 1
        total[1] += r["row_count"]
    assert all(n == spellings_n and rows == rows_n for n, rows, spellings_n, rows_n in clusters_seen.values())
    assert len(clusters_seen) < len(got)
