"""Ready-to-run reports over a folder of source tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds ``listing_rows``,
``brand_specs`` and ``upload_events`` as Parquet, and returns a DataFrame. Jobs that must
store tables write them below the session's shared folder (``spark.checkpoint.dir``) in
a new run folder and return the stored result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonefeed.operators import (
    cleaning,
    clusters,
    delivery,
    enrich,
    history,
    models,
    offers,
    quality,
    ranking,
    replay,
    report,
    sketches,
    summaries,
    value,
)
from phonefeed.plans import refresh as refresh_plan
from phonefeed.session import run_dir, store_once
from phonefeed.sources import tables
from phonefeed.sources.store import TableStore

log = logging.getLogger(__name__)


def staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows cleaned from the landed listing lines (lazy)."""
    return cleaning.clean_listings(tables.listing_rows(spark, data_dir))


def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched staging rows (lazy)."""
    return enrich.enrich_listings(staging_rows(spark, data_dir), tables.brand_specs(spark, data_dir))


def consume_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published above-mean listings; the enriched rows are stored, as their mean reads them too."""
    return report.premium_report(store_once(enriched_rows(spark, data_dir), "enriched"))


def premium_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched and consume tables; return the listings priced above the mean of all."""
    store = TableStore(spark, run_dir(spark, "premium"))
    refresh_plan.store_enriched(staging_rows(spark, data_dir), tables.brand_specs(spark, data_dir), store)
    return refresh_plan.publish(store)


def mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean selling price of the enriched listings and how many prices it averages."""
    return report.mean_price(enriched_rows(spark, data_dir))


def top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most expensive above-mean listing."""
    return report.top_item(consume_rows(spark, data_dir))


def consume_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 published listings by descending price."""
    return report.consume_preview(consume_rows(spark, data_dir))


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table: staging rows with OS and retailer of the exactly matching brand."""
    store = TableStore(spark, run_dir(spark, "enrich"))
    return refresh_plan.store_enriched(staging_rows(spark, data_dir), tables.brand_specs(spark, data_dir), store)


def enrich_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment with case- and white-space-insensitive brand matching."""
    return enrich.enrich_normalized(staging_rows(spark, data_dir), tables.brand_specs(spark, data_dir))


def unmatched_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging brand spellings that the exact lookup join loses."""
    return enrich.unmatched_brands(staging_rows(spark, data_dir), tables.brand_specs(spark, data_dir))


def unused_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows that no staging brand matches exactly."""
    return enrich.unused_specs(staging_rows(spark, data_dir), tables.brand_specs(spark, data_dir))


def specs_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup brands that collide once case and surrounding white space are ignored."""
    return enrich.specs_conflicts(tables.brand_specs(spark, data_dir))


def retailer_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailer spellings of the lookup grouped by case-insensitive key."""
    return enrich.retailer_variants(tables.brand_specs(spark, data_dir))


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging brand spellings by brand key, with exact and key matches in the lookup."""
    return enrich.brand_spelling_variants(staging_rows(spark, data_dir), tables.brand_specs(spark, data_dir))


def snapshot_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: staging rows, repeated rows and NULL counts, to follow feed quality."""
    landing = tables.listing_rows(spark, data_dir)
    return summaries.snapshot_quality_trend(cleaning.clean_listings(landing), landing.count())


def premium_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, enriched listings priced strictly above that snapshot's mean."""
    return report.premium_by_snapshot(store_once(enriched_rows(spark, data_dir)))


def top_item_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most expensive above-mean listing of every snapshot."""
    return report.top_item_by_snapshot(premium_by_snapshot(spark, data_dir))


def brand_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: listings, priced listings, mean, lowest and highest price."""
    return report.brand_price_summary(enriched_rows(spark, data_dir))


def retailer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published listings and their mean price per retailer spelling."""
    return report.retailer_summary(consume_rows(spark, data_dir))


def os_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of enriched listings per operating system."""
    return report.os_share(enriched_rows(spark, data_dir))


def price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched listings per 10,000-wide price band."""
    return report.price_band_counts(enriched_rows(spark, data_dir))


# ---------------------------------------------------------------- cleaning and profiles


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table (sorted by descending price) and return it as stored."""
    store = TableStore(spark, run_dir(spark, "clean"))
    return refresh_plan.clean(tables.listing_rows(spark, data_dir), store)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the stored staging table: NULLs per column, total NULLs, rows, duplicates."""
    store = TableStore(spark, run_dir(spark, "quality"))
    refresh_plan.clean(tables.listing_rows(spark, data_dir), store)
    return refresh_plan.profile(store)


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows whose Color is NULL."""
    return quality.null_rows(staging_rows(spark, data_dir), "Color")


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and empty-text counts of every landed column."""
    return quality.landing_profile(tables.listing_rows(spark, data_dir))


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, repeated lines, NULL brands, unreadable selling prices."""
    return quality.file_profile(tables.listing_rows(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines occurring more than once, with their number of copies."""
    return quality.duplicate_groups(tables.listing_rows(spark, data_dir))


def price_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct unreadable price texts per price column and their line counts."""
    return quality.price_parse_failures(tables.listing_rows(spark, data_dir))


def quarantine_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quarantined lines (with reasons) and passing lines; return the quarantine table."""
    store = TableStore(spark, run_dir(spark, "quarantine"))
    return refresh_plan.quarantine(tables.listing_rows(spark, data_dir), store)


def rating_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean readable rating per brand over the lines cleaning keeps."""
    return summaries.rating_by_brand(tables.listing_rows(spark, data_dir))


# ---------------------------------------------------------------- staging summaries and ranks


def brand_share_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each brand among a snapshot's staging rows."""
    return summaries.brand_share_by_snapshot(staging_rows(spark, data_dir))


def variant_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows per (Memory, Storage) as written."""
    return summaries.variant_mix(staging_rows(spark, data_dir))


def model_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct colour/memory/storage variants and rows per model."""
    return summaries.model_variant_counts(staging_rows(spark, data_dir))


def above_brand_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows priced strictly above their brand's mean price."""
    return summaries.above_brand_mean(store_once(staging_rows(spark, data_dir)))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows far from their peer group's median price (robust z-score above 3.5)."""
    return summaries.price_outliers(store_once(staging_rows(spark, data_dir)))


def price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging row numbered 1..n by descending price."""
    return ranking.price_rank(staging_rows(spark, data_dir))


def top_n_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most expensive staging rows with their global ranks."""
    return ranking.top_n(staging_rows(spark, data_dir), 20)


def top_3_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most expensive staging rows of every brand."""
    return ranking.top_3_per_brand(staging_rows(spark, data_dir))


def discount_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 staging listings with the deepest discount."""
    return ranking.discount_leaders(staging_rows(spark, data_dir))


# ---------------------------------------------------------------- history


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings added or removed between the two newest snapshots."""
    landing = tables.listing_rows(spark, data_dir)
    dates = cleaning.require_not_null(landing, cleaning.REQUIRED_COLUMNS).select("snapshot_date")
    return history.snapshot_diff(cleaning.clean_listings(landing), dates=dates)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a listing's lowest price between consecutive priced snapshots."""
    return history.price_changes(staging_rows(spark, data_dir))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive priced snapshots at the same lowest price."""
    return history.listing_history(staging_rows(spark, data_dir))


def listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state listings: seed from older snapshots, merge the newest, merge it again (no-op)."""
    staging = store_once(staging_rows(spark, data_dir))
    store = TableStore(spark, run_dir(spark, "upsert"))
    newest = staging.agg(F.max("snapshot_date")).first()[0]
    if newest is None:
        return history.current_state(staging)
    refresh_plan.seed_current_state(staging, store, newest)
    refresh_plan.upsert_snapshots(staging, store, [newest])
    return refresh_plan.upsert_snapshots(staging, store, [newest])


def snapshot_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging partitioned by snapshot, then rebuild the newest partition in place."""
    landing = tables.listing_rows(spark, data_dir)
    path = run_dir(spark, "staging-partitions") + "/staging"
    refresh_plan.write_staging_partitions(landing, path)
    newest = landing.agg(F.max("snapshot_date")).first()[0]
    return refresh_plan.snapshot_partition_overwrite(spark, landing, path, newest)


# ---------------------------------------------------------------- delivery


def arrived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notified CSV files at their newest version."""
    return delivery.arrived_files(tables.upload_events(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed after a file of a later snapshot."""
    return delivery.late_files(tables.listing_rows(spark, data_dir))


def reconcile_files_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files without notification and notified CSV files without lines."""
    return delivery.reconcile_files_events(tables.listing_rows(spark, data_dir), tables.upload_events(spark, data_dir))


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: files, lines, late files, staging rows and brands."""
    landing = tables.listing_rows(spark, data_dir)
    return delivery.snapshot_summary(landing, cleaning.clean_listings(landing))


# ---------------------------------------------------------------- sketches and models


def approx_distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (Brand, Model) pairs per snapshot."""
    return sketches.approx_distinct_models(staging_rows(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile selling price."""
    return sketches.approx_price_quantiles(staging_rows(spark, data_dir))


def approx_brand_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands holding at least 5% of staging rows."""
    return sketches.approx_brand_heavy_hitters(staging_rows(spark, data_dir))


def approx_median_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median selling price per brand."""
    return sketches.approx_median_price_by_brand(staging_rows(spark, data_dir))


def price_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five price levels by k-means on log prices."""
    return models.price_kmeans(staging_rows(spark, data_dir))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted prices for the newest snapshot; stores test and baseline mean absolute error."""
    predictions, metrics = models.price_model(staging_rows(spark, data_dir))
    row = store_once(metrics, "price-model-metrics").first()
    log.info("price model: test MAE %s, baseline MAE %s over %s rows", row["test_mae"], row["baseline_mae"], row["test_rows"])
    return predictions


def brand_from_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands inferred from model text for rows without a brand; stores held-out accuracy."""
    predictions, metrics = models.brand_from_model(staging_rows(spark, data_dir), tables.brand_specs(spark, data_dir))
    row = store_once(metrics, "brand-model-metrics").first()
    log.info("brand model: held-out accuracy %s over %s rows", row["holdout_accuracy"], row["holdout_rows"])
    return predictions


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing spellings grouped into products."""
    return clusters.product_clusters(staging_rows(spark, data_dir))


# ---------------------------------------------------------------- the whole refresh


def listing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh of the newest snapshot, every layer stored; returns consume rows."""
    return refresh_plan.refresh_tables(
        spark,
        f"{data_dir.rstrip('/')}/{tables.LISTING_ROWS}.parquet",
        f"{data_dir.rstrip('/')}/{tables.BRAND_SPECS}.parquet",
        run_dir(spark, "refresh"),
    )


def best_value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of the newest snapshot that no other beats on price, memory and storage together."""
    newest = refresh_plan.newest_snapshot(tables.listing_rows(spark, data_dir))
    return value.best_value(store_once(value.with_sizes(cleaning.clean_listings(newest)), "sized-listings"))


def published_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the refresh would have published after every arrival."""
    return replay.published_history(tables.listing_rows(spark, data_dir), tables.brand_specs(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market's price level from snapshot to snapshot."""
    return history.price_index(staging_rows(spark, data_dir))


def retailer_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far retailers' prices for the same listing lie apart, per snapshot."""
    return offers.retailer_price_gap(tables.retailer_offers(spark, data_dir))


def rebuild_brand_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the brand lookup, then replace it by one that recommends the cheapest retailers."""
    store = TableStore(spark, run_dir(spark, "brand-lookup"))
    store.write(tables.brand_specs(spark, data_dir), refresh_plan.LOOKUP)
    return refresh_plan.rebuild_lookup(tables.retailer_offers(spark, data_dir), store)


def offer_at_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with the newest retailer offer known at its snapshot date."""
    return offers.offer_at_listing(staging_rows(spark, data_dir), tables.retailer_offers(spark, data_dir))


def real_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertised discounts next to the drop from the lowest price of the last 30 days."""
    return history.real_discounts(staging_rows(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary table behind the dashboard: figures for every combination of its filters."""
    store, rows = TableStore(spark, run_dir(spark, "cube")), tables.listing_rows(spark, data_dir).count()
    return refresh_plan.store_dashboard_cube(enriched_rows(spark, data_dir), store, rows)


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every snapshot's delivery and publish the newest complete one."""
    store = TableStore(spark, run_dir(spark, "gated"))
    return refresh_plan.gated_refresh(tables.listing_rows(spark, data_dir), tables.brand_specs(spark, data_dir), store)


def withdraw_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the newest snapshot, then take back its file that landed last."""
    store = TableStore(spark, run_dir(spark, "withdrawal"))
    landing, specs = tables.listing_rows(spark, data_dir), tables.brand_specs(spark, data_dir)
    published = refresh_plan.listing_refresh(landing, specs, store)
    last = store.read_released(refresh_plan.LANDING).orderBy(F.desc("landed_at"), F.desc("source_file")).first()
    return published if last is None else refresh_plan.withdraw_file(landing, specs, store, last["source_file"])
