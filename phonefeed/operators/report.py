"""The above-mean report and the summaries built on enriched or published listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonefeed.operators.cleaning import with_staging
from phonefeed.operators.enrich import ENRICHED_COLUMNS
from phonefeed.operators.joins import broadcast_if_small
from phonefeed.session import store_once

PRICE = "Selling_Price"


def ordered(columns: list[str], first_desc: str | None = None) -> list[Column]:
    """Sort order: ``first_desc`` descending with NULLs last, then ``columns`` ascending, NULLs last.

    Strings compare by their UTF-8 bytes, which is Unicode code point order.
    """
    out = [F.col(first_desc).desc_nulls_last()] if first_desc else []
    return out + [F.col(c).asc_nulls_last() for c in columns if c != first_desc]


def mean_price(df: DataFrame, column: str = PRICE) -> DataFrame:
    """One row: the unrounded mean of the non-NULL values and how many there are."""
    return df.agg(
        F.avg(column).cast("double").alias("mean_price"),
        F.count(column).alias("priced_rows"),
    )


def above_mean(df: DataFrame, column: str = PRICE) -> DataFrame:
    """Rows strictly above the table's mean of ``column``; NULLs and rows equal to it drop.

    The mean is an uncorrelated scalar subquery: Spark aggregates partially on every
    executor, and the plan shares the scan with the filter.
    """
    threshold = df.agg(F.avg(column)).scalar()
    return df.where(F.col(column) > threshold)


def premium_report(enriched: DataFrame) -> DataFrame:
    """Enriched listings priced strictly above the mean price of all enriched listings."""
    return above_mean(enriched).select(*[c for c in ENRICHED_COLUMNS if c in enriched.columns])


def sort_by_price(df: DataFrame) -> DataFrame:
    """Global descending sort by price, ties by the other columns (range-partitioned)."""
    return df.orderBy(*ordered(df.columns, PRICE))


def top_item(consume: DataFrame) -> DataFrame:
    """The most expensive published listing: Brand, Model, Selling_Price (empty if none).

    ``orderBy(...).limit(1)`` runs as a per-partition top-1 and a merge of those rows.
    """
    tie_order = [c for c in ENRICHED_COLUMNS if c in consume.columns]
    return consume.orderBy(*ordered(tie_order, PRICE)).limit(1).select("Brand", "Model", PRICE)


def preview(df: DataFrame, order: list[Column], n: int = 20, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their positions 1..n.

    The limit runs as a distributed top-k; only the ``n`` kept rows are numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def consume_preview(consume: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` published listings by descending price, ties by the other columns."""
    tie_order = [c for c in ENRICHED_COLUMNS if c in consume.columns]
    return preview(consume.select(*tie_order), ordered(tie_order, PRICE), n)


def group_stats_join(rows: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Attach per-group statistics to every row, NULL keys matching NULL keys.

    The statistics are stored first, so that their true size is known: when they are small
    they are broadcast and the rows stay where they are, however few and large the groups.
    """
    stats = broadcast_if_small(store_once(stats, "group-statistics"))
    renamed = stats.select(*[F.col(k).alias(f"_g_{k}") for k in keys], *[c for c in stats.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & rows[k].eqNullSafe(renamed[f"_g_{k}"])
    return rows.join(renamed, cond, "inner").drop(*[f"_g_{k}" for k in keys])


def above_group_mean(rows: DataFrame, keys: list[str], column: str = PRICE, mean_col: str = "group_mean") -> DataFrame:
    """Rows strictly above the mean of ``column`` within their group; NULL keys form a group."""
    stats = rows.groupBy(*keys).agg(F.avg(column).cast("double").alias(mean_col)).where(F.col(mean_col).isNotNull())
    return group_stats_join(rows, stats, keys).where(F.col(column) > F.col(mean_col))


def premium_by_snapshot(enriched: DataFrame) -> DataFrame:
    """For each snapshot, enriched listings priced strictly above that snapshot's mean."""
    return above_group_mean(enriched, ["snapshot_date"], mean_col="_snapshot_mean").select(*ENRICHED_COLUMNS)


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered 1..n within the group.

    Spark plans the rank filter as a partial per-partition group limit before the
    shuffle, so each map task sends at most ``n`` rows per group: a hot group stays cheap.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def top_item_by_snapshot(premium: DataFrame) -> DataFrame:
    """The most expensive above-mean listing of every snapshot."""
    tie_order = [c for c in ENRICHED_COLUMNS if c != "snapshot_date"]
    top = top_per_group(premium, ["snapshot_date"], ordered(tie_order, PRICE), 1, "_r")
    return top.select("snapshot_date", "Brand", "Model", PRICE)


def brand_price_summary(enriched: DataFrame) -> DataFrame:
    """Per brand: rows, priced rows, mean, lowest and highest selling price."""
    return enriched.groupBy("Brand").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count(PRICE).alias("priced_count"),
        F.avg(PRICE).cast("double").alias("mean_price"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
    )


def retailer_summary(consume: DataFrame) -> DataFrame:
    """Per exact retailer spelling: published listings and their mean price."""
    return consume.groupBy("Best_Place_to_Buy").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.avg(PRICE).cast("double").alias("mean_price"),
    )


def share_of_total(counts: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Add ``count / total`` where total is the sum of ``count_col`` (a scalar subquery)."""
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, (F.col(count_col) / total).cast("double"))


def os_share(enriched: DataFrame) -> DataFrame:
    """Share of enriched listings per OS_Type (NULL is its own row)."""
    counts = enriched.groupBy("OS_Type").agg(F.count(F.lit(1)).alias("listing_count"))
    return share_of_total(counts, "listing_count")


def price_band_counts(enriched: DataFrame, width: int = 10_000) -> DataFrame:
    """Listings per price band [k*width, (k+1)*width); negative prices in negative bands."""
    band = (F.floor(F.col(PRICE) / F.lit(width)) * F.lit(width)).cast("int")
    return (
        enriched.where(F.col(PRICE).isNotNull())
        .groupBy(band.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )


# Reference SQL (DuckDB) for the reports above, over listing_rows and brand_specs.
_CONSUME_ORDER = (
    "Selling_Price DESC NULLS LAST, snapshot_date ASC NULLS LAST, Brand ASC NULLS LAST, Model ASC NULLS LAST, "
    "Color ASC NULLS LAST, Storage ASC NULLS LAST, OS_Type ASC NULLS LAST, Best_Place_to_Buy ASC NULLS LAST"
)
_PREMIUM_BY_SNAPSHOT = """
SELECT e.* FROM enriched e
JOIN (SELECT snapshot_date, avg(Selling_Price) AS m FROM enriched GROUP BY snapshot_date) a
  ON e.snapshot_date = a.snapshot_date
WHERE e.Selling_Price > a.m
"""
ENRICH_LISTINGS_SQL = with_staging("SELECT * FROM enriched")
PREMIUM_REPORT_SQL = with_staging("SELECT * FROM consume")
MEAN_PRICE_SQL = with_staging(
    "SELECT CAST(avg(Selling_Price) AS DOUBLE) AS mean_price, CAST(count(Selling_Price) AS BIGINT) AS priced_rows FROM enriched"
)
TOP_ITEM_SQL = with_staging(f"SELECT Brand, Model, Selling_Price FROM consume ORDER BY {_CONSUME_ORDER} LIMIT 1")
CONSUME_PREVIEW_SQL = with_staging(
    f"SELECT *, CAST(row_number() OVER (ORDER BY {_CONSUME_ORDER}) AS INTEGER) AS position FROM consume "
    "QUALIFY position <= 20"
)
PREMIUM_BY_SNAPSHOT_SQL = with_staging(_PREMIUM_BY_SNAPSHOT)
TOP_ITEM_BY_SNAPSHOT_SQL = with_staging(
    "SELECT snapshot_date, Brand, Model, Selling_Price FROM premium "
    "QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY Selling_Price DESC NULLS LAST, "
    "Brand ASC NULLS LAST, Model ASC NULLS LAST, Color ASC NULLS LAST, Storage ASC NULLS LAST, "
    "OS_Type ASC NULLS LAST, Best_Place_to_Buy ASC NULLS LAST) = 1",
    premium=_PREMIUM_BY_SNAPSHOT,
)
BRAND_PRICE_SUMMARY_SQL = with_staging(
    "SELECT Brand, CAST(count(*) AS BIGINT) AS listing_count, CAST(count(Selling_Price) AS BIGINT) AS priced_count, "
    "CAST(avg(Selling_Price) AS DOUBLE) AS mean_price, min(Selling_Price) AS min_price, max(Selling_Price) AS max_price "
    "FROM enriched GROUP BY Brand"
)
RETAILER_SUMMARY_SQL = with_staging(
    "SELECT Best_Place_to_Buy, CAST(count(*) AS BIGINT) AS listing_count, CAST(avg(Selling_Price) AS DOUBLE) AS mean_price "
    "FROM consume GROUP BY Best_Place_to_Buy"
)
OS_SHARE_SQL = with_staging(
    "SELECT OS_Type, CAST(count(*) AS BIGINT) AS listing_count, "
    "CAST(count(*) / sum(count(*)) OVER () AS DOUBLE) AS share FROM enriched GROUP BY OS_Type"
)
PRICE_BAND_COUNTS_SQL = with_staging(
    "SELECT CAST(floor(Selling_Price / 10000) * 10000 AS INTEGER) AS band_start, CAST(count(*) AS BIGINT) AS listing_count "
    "FROM enriched WHERE Selling_Price IS NOT NULL GROUP BY 1"
)
