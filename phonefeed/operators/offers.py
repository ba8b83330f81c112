"""Retailers' offers: price gaps between retailers, and which retailer is cheapest for a brand.

An offer counts for a listing key (Brand, Model, Color, Memory, Storage, cleaned like a
listing) and a snapshot. Retailers are told apart by name without case and surrounding white
space, and each stands for its cheapest offer, so repeated offers and other spellings change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonefeed.functions.text import KEY_WHITESPACE, whitespace_key
from phonefeed.operators import cleaning
from phonefeed.operators.cleaning import duck_price
from phonefeed.operators.history import LISTING_KEY, PRICE


def retailer_prices(offers: DataFrame) -> DataFrame:
    """Each retailer's lowest price per listing key and snapshot: key, snapshot_date, retailer_key, price.

    Offers without Memory, Storage, a retailer name or a readable price above 0 are left out.
    """
    kept = cleaning.require_not_null(offers, cleaning.REQUIRED_COLUMNS)
    typed = cleaning.lenient_int(cleaning.trim_columns(kept, cleaning.TRIMMED_COLUMNS), [PRICE])
    named = typed.withColumn("retailer_key", whitespace_key("Retailer")).where(f"{PRICE} > 0 AND retailer_key <> ''")
    return named.groupBy(*LISTING_KEY, "snapshot_date", "retailer_key").agg(F.min(PRICE).alias("price"))


def retailer_price_gap(offers: DataFrame) -> DataFrame:
    """Per listing key and snapshot: retailers, their lowest and highest price, and the gap between."""
    spread = retailer_prices(offers).groupBy(*LISTING_KEY, "snapshot_date").agg(
        F.count(F.lit(1)).alias("retailer_count"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )
    return spread.withColumn("gap", F.col("highest_price").cast("long") - F.col("lowest_price").cast("long"))


def cheapest_retailers(offers: DataFrame) -> DataFrame:
    """Per Brand: the retailer that is most often cheapest, and how often (its wins).

    For each listing key and snapshot every retailer at the lowest price wins once. Retailers
    with equally many wins go by the first name in code point order. The window over a key and
    snapshot holds one row per retailer, however many offers there are.
    """
    same = Window.partitionBy(*LISTING_KEY, "snapshot_date")
    lowest = retailer_prices(offers).withColumn("lowest", F.min("price").over(same)).where("price = lowest")
    wins = lowest.groupBy("Brand", "retailer_key").agg(F.count(F.lit(1)).alias("wins"))
    best = F.min(F.struct((-F.col("wins")).alias("order"), "retailer_key", "wins")).alias("best")
    return wins.groupBy("Brand").agg(best).select("Brand", "best.retailer_key", "best.wins")


def recommend_retailers(specs: DataFrame, offers: DataFrame) -> DataFrame:
    """The brand lookup with Best_Place_to_Buy taken from real offers, and the wins behind it.

    Brands match exactly. A brand without wins keeps its present retailer and has 0 wins; a
    brand that only has offers adds no row.
    """
    best = cheapest_retailers(offers).withColumnRenamed("Brand", "_offer_brand")
    joined = specs.drop("wins").join(best, F.col("Brand") == F.col("_offer_brand"), "left")
    return joined.select(
        "Brand",
        F.coalesce("retailer_key", "Best_Place_to_Buy").alias("Best_Place_to_Buy"),
        "OS_Type",
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
    )


def offer_at_listing(staging: DataFrame, offers: DataFrame) -> DataFrame:
    """Every staging row with the cheapest offer of the newest date not after its snapshot.

    Adds offer_date, offer_price and retailer_key, NULL without an offer; a key with a NULL
    matches nothing. Each listing key has one row with its offers, one per date, so the
    staging rows are read and moved once, and none is repeated by the join.
    """
    when = "snapshot_date"
    cheapest = F.min(F.struct("price", "retailer_key")).alias("best")
    best = retailer_prices(offers).dropna(subset=LISTING_KEY).groupBy(*LISTING_KEY, when).agg(cheapest)
    offer = F.struct(F.col(when).alias("offer_date"), F.col("best.price").alias("offer_price"), "best.retailer_key")
    known = best.groupBy(*LISTING_KEY).agg(F.collect_list(offer).alias("offers"))
    newest = F.array_max(F.filter("offers", lambda o: o["offer_date"] <= F.col(when))).alias("offer")
    return staging.join(known, LISTING_KEY, "left").select(*cleaning.STAGING_COLUMNS, newest).select(*cleaning.STAGING_COLUMNS, "offer.*")


# Reference SQL (DuckDB) for the offer reports, over retailer_offers and brand_specs.
_KEY = ", ".join(LISTING_KEY)
_RETAILER_PRICES = f"""
SELECT {_KEY}, snapshot_date, retailer_key, min(price) AS price
FROM (SELECT trim(Brand, ' ') AS Brand, trim(Model, ' ') AS Model, trim(Color, ' ') AS Color, Memory, Storage,
             snapshot_date, lower(trim(Retailer, '{KEY_WHITESPACE}')) AS retailer_key, {duck_price(PRICE)} AS price
      FROM retailer_offers WHERE Memory IS NOT NULL AND Storage IS NOT NULL)
WHERE price > 0 AND retailer_key <> '' GROUP BY ALL
"""
RETAILER_PRICE_GAP_SQL = f"""
WITH prices AS ({_RETAILER_PRICES})
SELECT {_KEY}, snapshot_date, CAST(count(*) AS BIGINT) AS retailer_count, min(price) AS lowest_price,
       max(price) AS highest_price, CAST(max(price) AS BIGINT) - min(price) AS gap
FROM prices GROUP BY ALL
"""
REBUILT_LOOKUP_SQL = f"""
WITH prices AS ({_RETAILER_PRICES}),
ranked AS (SELECT *, rank() OVER (PARTITION BY {_KEY}, snapshot_date ORDER BY price) AS place FROM prices),
wins AS (SELECT Brand, retailer_key, count(*) AS wins FROM ranked WHERE place = 1 GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY Brand ORDER BY wins DESC, retailer_key) AS place FROM wins)
SELECT s.Brand, coalesce(b.retailer_key, s.Best_Place_to_Buy) AS Best_Place_to_Buy, s.OS_Type,
       CAST(coalesce(b.wins, 0) AS BIGINT) AS wins
FROM brand_specs s LEFT JOIN best b ON s.Brand = b.Brand AND b.place = 1
"""
OFFER_AT_LISTING_SQL = cleaning.with_staging(
    "SELECT s.*, o.snapshot_date AS offer_date, o.price AS offer_price, o.retailer_key FROM (SELECT *, row_number() OVER () AS i FROM staging) s "
    "LEFT JOIN prices o ON o.snapshot_date <= s.snapshot_date AND " + " AND ".join(f"o.{k} = s.{k}" for k in LISTING_KEY)
    + " QUALIFY row_number() OVER (PARTITION BY s.i ORDER BY o.snapshot_date DESC NULLS LAST, o.price, o.retailer_key) = 1",
    prices=_RETAILER_PRICES,
).replace("SELECT s.*,", "SELECT s.* EXCLUDE (i),")
