"""Enrichment with the brand lookup, and checks of how well the lookup matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonefeed.functions.text import KEY_WHITESPACE, brand_key, whitespace_key
from phonefeed.operators.cleaning import with_staging
from phonefeed.operators.joins import broadcast_if_small

ENRICHED_COLUMNS = [
    "snapshot_date",
    "Brand",
    "Model",
    "Color",
    "Storage",
    "Selling_Price",
    "OS_Type",
    "Best_Place_to_Buy",
]
LOOKUP_COLUMNS = ["Brand", "Best_Place_to_Buy", "OS_Type"]


def lookup_key_column(lookup: DataFrame) -> str:
    """The lookup's key column: ``Brand1`` when present, else ``Brand``."""
    return "Brand1" if "Brand1" in lookup.columns else "Brand"


def rename_key(lookup: DataFrame, to: str = "Brand1") -> DataFrame:
    """Rename the lookup key column (``Brand`` or ``Brand1``) to ``to``."""
    key = lookup_key_column(lookup)
    return lookup if key == to else lookup.withColumnRenamed(key, to)


def lookup_join(df: DataFrame, lookup: DataFrame, key: str = "Brand") -> DataFrame:
    """Inner equi-join of ``df[key]`` with the lookup key, exact text match.

    NULL and unmatched keys drop out; a key repeated in the lookup repeats its rows. The
    lookup is broadcast when a bounded count shows it is small; the listing side is then
    never shuffled, so a brand holding a large share of rows costs nothing extra.
    """
    checked = broadcast_if_small(lookup)
    side = rename_key(checked, "_lookup_key")
    return df.join(side, df[key] == side["_lookup_key"], "inner").drop("_lookup_key")


def enrich_listings(staging: DataFrame, specs: DataFrame) -> DataFrame:
    """Staging rows with OS_Type and Best_Place_to_Buy of their exactly matching brand."""
    columns = [c for c in ENRICHED_COLUMNS if c in staging.columns or c in ("OS_Type", "Best_Place_to_Buy")]
    return lookup_join(staging, specs).select(*columns)


def enrich_normalized(staging: DataFrame, specs: DataFrame) -> DataFrame:
    """Enrichment matching brands by case- and white-space-insensitive key.

    Brand is the lookup's spelling; listing_brand keeps the staging text.
    """
    side = rename_key(specs, "_lookup_brand").withColumn("_key", brand_key("_lookup_brand"))
    side = broadcast_if_small(side)
    rows = staging.withColumn("_key", brand_key("Brand"))
    joined = rows.join(side, "_key", "inner")
    return joined.select(
        "snapshot_date",
        F.col("_lookup_brand").alias("Brand"),
        "Model",
        "Color",
        "Storage",
        "Selling_Price",
        "OS_Type",
        "Best_Place_to_Buy",
        F.col("Brand").alias("listing_brand"),
    )


def unmatched_brands(staging: DataFrame, specs: DataFrame) -> DataFrame:
    """Staging brand spellings with no exact lookup match, and the rows each loses.

    Rows are counted per brand first (partial aggregation), so only one row per brand
    reaches the anti join.
    """
    per_brand = staging.groupBy("Brand").agg(F.count(F.lit(1)).alias("row_count"))
    side = broadcast_if_small(rename_key(specs, "_lookup_key").select("_lookup_key"))
    return per_brand.join(side, per_brand["Brand"] == side["_lookup_key"], "left_anti")


def unused_specs(staging: DataFrame, specs: DataFrame) -> DataFrame:
    """Lookup rows that no staging Brand equals exactly."""
    lookup = rename_key(specs, "Brand")
    brands = staging.select(F.col("Brand").alias("_staging_brand")).where(F.col("_staging_brand").isNotNull()).distinct()
    return lookup.join(brands, lookup["Brand"] == brands["_staging_brand"], "left_anti").select(*LOOKUP_COLUMNS)


def specs_conflicts(specs: DataFrame) -> DataFrame:
    """Lookup rows whose brand key (case and surrounding white space ignored) is shared."""
    lookup = rename_key(specs, "Brand").withColumn("brand_key", brand_key("Brand"))
    shared = (
        lookup.groupBy("brand_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("brand_key")
    )
    return lookup.join(shared, "brand_key", "left_semi").select(*LOOKUP_COLUMNS, "brand_key")


def retailer_variants(specs: DataFrame) -> DataFrame:
    """Retailer spellings grouped by case- and white-space-insensitive key."""
    rows = specs.where(F.col("Best_Place_to_Buy").isNotNull()).withColumn(
        "retailer_key", whitespace_key("Best_Place_to_Buy")
    )
    return rows.groupBy("retailer_key").agg(
        F.count_distinct("Best_Place_to_Buy").alias("spelling_count"),
        F.count(F.lit(1)).alias("brand_count"),
    )



def brand_spelling_variants(staging: DataFrame, specs: DataFrame) -> DataFrame:
    """Staging brand spellings grouped by brand key, with what the exact join does to them.

    One row per non-NULL staging Brand spelling: brand_key, Brand, row_count,
    exact_match (the spelling is a lookup brand), key_match (some lookup brand has the
    same key, so normalised matching would keep its rows) and key_spellings (spellings
    sharing the key). Rows are counted per spelling first; everything after works on one
    row per spelling.
    """
    per = (
        staging.where(F.col("Brand").isNotNull())
        .groupBy("Brand")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("brand_key", brand_key("Brand"))
    )
    lookup = rename_key(specs, "_lookup_brand")
    exact = broadcast_if_small(lookup.select(F.col("_lookup_brand").alias("_exact")).distinct())
    keys = broadcast_if_small(lookup.select(brand_key("_lookup_brand").alias("_key")).distinct())
    flagged = per.join(exact, per["Brand"] == exact["_exact"], "left").join(keys, per["brand_key"] == keys["_key"], "left")
    spellings = per.groupBy("brand_key").agg(F.count(F.lit(1)).alias("key_spellings"))
    return flagged.join(spellings, "brand_key", "inner").select(
        "brand_key",
        "Brand",
        "row_count",
        F.col("_exact").isNotNull().alias("exact_match"),
        F.col("_key").isNotNull().alias("key_match"),
        "key_spellings",
    )

# Reference SQL (DuckDB) for the lookup reports, over listing_rows and brand_specs.
_KEY_CHARS = KEY_WHITESPACE
ENRICH_NORMALIZED_SQL = with_staging(
    "SELECT s.snapshot_date, b.Brand, s.Model, s.Color, s.Storage, s.Selling_Price, b.OS_Type, b.Best_Place_to_Buy, "
    "s.Brand AS listing_brand FROM staging s JOIN brand_specs b "
    f"ON lower(trim(s.Brand, '{_KEY_CHARS}')) = lower(trim(b.Brand, '{_KEY_CHARS}'))"
)
UNMATCHED_BRANDS_SQL = with_staging(
    "SELECT Brand, CAST(count(*) AS BIGINT) AS row_count FROM staging s "
    "WHERE NOT EXISTS (SELECT 1 FROM brand_specs b WHERE b.Brand = s.Brand) GROUP BY Brand"
)
UNUSED_SPECS_SQL = with_staging(
    "SELECT Brand, Best_Place_to_Buy, OS_Type FROM brand_specs b "
    "WHERE NOT EXISTS (SELECT 1 FROM staging s WHERE s.Brand = b.Brand)"
)
SPECS_CONFLICTS_SQL = (
    f"WITH k AS (SELECT *, lower(trim(Brand, '{_KEY_CHARS}')) AS brand_key FROM brand_specs) "
    "SELECT Brand, Best_Place_to_Buy, OS_Type, brand_key FROM k "
    "WHERE brand_key IN (SELECT brand_key FROM k GROUP BY brand_key HAVING count(*) > 1)"
)
RETAILER_VARIANTS_SQL = (
    f"SELECT lower(trim(Best_Place_to_Buy, '{_KEY_CHARS}')) AS retailer_key, "
    "CAST(count(DISTINCT Best_Place_to_Buy) AS BIGINT) AS spelling_count, CAST(count(*) AS BIGINT) AS brand_count "
    "FROM brand_specs WHERE Best_Place_to_Buy IS NOT NULL GROUP BY 1"
)
BRAND_SPELLING_VARIANTS_SQL = with_staging(
    f"SELECT lower(trim(Brand, '{_KEY_CHARS}')) AS brand_key, Brand, row_count, "
    "Brand IN (SELECT Brand FROM brand_specs) AS exact_match, "
    f"lower(trim(Brand, '{_KEY_CHARS}')) IN (SELECT lower(trim(Brand, '{_KEY_CHARS}')) FROM brand_specs) AS key_match, "
    f"CAST(count(*) OVER (PARTITION BY lower(trim(Brand, '{_KEY_CHARS}'))) AS BIGINT) AS key_spellings FROM per",
    per="SELECT Brand, CAST(count(*) AS BIGINT) AS row_count FROM staging WHERE Brand IS NOT NULL GROUP BY Brand",
)
