"""Readers for the source tables kept as Parquet files in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_ROWS = "listing_rows"
UPLOAD_EVENTS = "upload_events"
BRAND_SPECS = "brand_specs"
RETAILER_OFFERS = "retailer_offers"

# Columns of the landed listing lines, in table order.
LANDING_COLUMNS = [
    "source_file",
    "snapshot_date",
    "landed_at",
    "Brand",
    "Model",
    "Color",
    "Memory",
    "Storage",
    "Rating",
    "Selling_Price",
    "Original_Price",
]
# The text columns that come from the CSV body (everything but the file metadata).
CSV_COLUMNS = ["Brand", "Model", "Color", "Memory", "Storage", "Rating", "Selling_Price", "Original_Price"]

EVENT_COLUMNS = [
    "event_id",
    "bucket",
    "object_name",
    "generation",
    "size_bytes",
    "content_type",
    "event_type",
    "time_created",
    "event_time",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the whole Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_ROWS)


def upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_EVENTS)


def brand_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BRAND_SPECS)


def retailer_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RETAILER_OFFERS)
