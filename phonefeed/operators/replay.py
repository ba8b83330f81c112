"""Replay of the feed: what each refresh would have published, one row per arrival.

A refresh publishes the newest snapshot's enriched listings above their mean price. The mean
moves with every file, so the rows above it must be counted anew for each arrival. Counting
them from all lines each time would grow with the square of the files. Instead prices are
counted once per arrival and range of prices, from single prices up to wide ranges, and the
rows above a mean are the sum of a few running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonefeed.operators.cleaning import ENRICHED_ROWS_SQL, duck_price, clean_listings
from phonefeed.operators.enrich import lookup_join
from phonefeed.operators.history import PRICE
from phonefeed.session import store_once

# Prices are 32-bit integers; moved above 0 they have eight digits of four bits each.
LOWEST_PRICE = -(1 << 31)
DIGITS, DIGIT_BITS = 8, 4
ARRIVAL = ["snapshot_date", "landed_at"]


def _price_ranges(prices: DataFrame) -> DataFrame:
    """Rows per arrival and price range; a range of level k holds prices that differ in their last k digits."""
    level = F.explode(F.sequence(F.lit(0), F.lit(DIGITS - 1))).alias("level")
    leveled = prices.where(F.col(PRICE).isNotNull()).select(*ARRIVAL, (F.col(PRICE).cast("long") - LOWEST_PRICE).alias("p"), "n", level)
    ranged = leveled.withColumn("range", F.expr(f"shiftright(p, {DIGIT_BITS} * level)"))
    return ranged.groupBy(*ARRIVAL, "level", "range").agg(F.sum("n").alias("n"))


def _ranges_above(means: DataFrame) -> DataFrame:
    """The price ranges that together hold every price above each arrival's mean."""
    level = F.explode(F.sequence(F.lit(0), F.lit(DIGITS - 1))).alias("level")
    leveled = means.select(*ARRIVAL, (F.floor("mean_price").cast("long") - LOWEST_PRICE).alias("p"), level)
    own = F.expr(f"shiftright(p, {DIGIT_BITS} * level)")
    last = own.bitwiseOR(F.lit((1 << DIGIT_BITS) - 1).cast("long"))
    above = F.when(own < last, F.sequence(own + 1, last))
    return leveled.select(*ARRIVAL, "level", F.explode(above).alias("range"))


def rows_above_mean(prices: DataFrame, means: DataFrame) -> DataFrame:
    """Per arrival: rows of its snapshot arrived so far whose price is above ``mean_price``.

    ``prices`` holds n rows per snapshot_date, landed_at and price. Running counts are kept
    per price range, so each window holds at most two rows per arrival.
    """
    counted = _price_ranges(prices).withColumn("asked", F.lit(False))
    asked = _ranges_above(means).withColumns({"n": F.lit(0).cast("long"), "asked": F.lit(True)})
    so_far = Window.partitionBy("snapshot_date", "level", "range").orderBy("landed_at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    running = counted.unionByName(asked).withColumn("n", F.sum("n").over(so_far))
    return running.where("asked").groupBy(*ARRIVAL).agg(F.sum("n").alias("published_rows"))


def running_figures(prices: DataFrame) -> DataFrame:
    """Per snapshot and arrival, over all lines of the snapshot arrived so far: the published figures."""
    so_far = Window.partitionBy("snapshot_date").orderBy("landed_at")
    price = F.col(PRICE).cast("long")
    sums = prices.groupBy(*ARRIVAL).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(price.isNotNull(), F.col("n"))), F.lit(0)).alias("priced"),
        F.coalesce(F.sum(price * F.col("n")), F.lit(0)).alias("total"),
        F.max(PRICE).alias("highest"),
    )
    totals = {c: F.sum(c).over(so_far) for c in ("rows", "priced", "total")} | {"highest": F.max("highest").over(so_far)}
    mean = F.when(F.col("priced") > 0, F.col("total").cast("double") / F.col("priced")).alias("mean_price")
    means = store_once(sums.withColumns(totals).select(*ARRIVAL, F.col("rows").alias("enriched_rows"), mean, "highest"), "running-means")
    above = rows_above_mean(prices, means.where(F.col("mean_price").isNotNull()))
    top = F.when(F.col("highest") > F.col("mean_price"), F.col("highest")).alias("top_price")
    published = F.coalesce("published_rows", F.lit(0)).cast("long").alias("published_rows")
    return means.join(above, ARRIVAL, "left").select(*ARRIVAL, "enriched_rows", "mean_price", published, top)


def published_history(landing: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per landing time: the snapshot a refresh would have published then, and its figures.

    Lines of one file land together and never count as repeats of another file's lines, so
    each landed line is cleaned and enriched once. Files that only hold older snapshots repeat
    the figures before them. After the first aggregation there is one row per landing time.
    """
    enriched = lookup_join(clean_listings(landing, keep=("landed_at",)), specs)
    prices = store_once(enriched.groupBy(*ARRIVAL, PRICE).agg(F.count(F.lit(1)).alias("n")), "arrived-prices")
    in_order = Window.orderBy("landed_at")
    arrivals = landing.groupBy("landed_at").agg(F.max("snapshot_date").alias("newest"))
    arrivals = arrivals.withColumn("snapshot_date", F.max("newest").over(in_order))
    current = arrivals.join(running_figures(prices), ARRIVAL, "left")
    # A snapshot starts without figures until one of its lines can be enriched.
    since = Window.partitionBy("snapshot_date").orderBy("landed_at")
    last = {c: F.last(c, ignorenulls=True).over(since) for c in ("enriched_rows", "mean_price", "published_rows")}
    figures = F.last(F.when(F.col("enriched_rows").isNotNull(), F.struct("top_price")), ignorenulls=True).over(since)
    filled = current.withColumns(last | {"top_price": figures["top_price"]})
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("enriched_rows", "published_rows")]
    return filled.select("landed_at", "snapshot_date", counts[0], "mean_price", counts[1], "top_price")


# Reference SQL (DuckDB): each landing time's figures, computed anew from all lines arrived by then.
PUBLISHED_HISTORY_SQL = f"""
WITH staging AS (
  SELECT snapshot_date, landed_at, trim(Brand, ' ') AS Brand, Model, Color, Storage, {duck_price(PRICE)} AS Selling_Price
  FROM (SELECT DISTINCT * FROM listing_rows) WHERE Memory IS NOT NULL AND Storage IS NOT NULL),
enriched AS ({ENRICHED_ROWS_SQL.replace("SELECT s.snapshot_date,", "SELECT s.landed_at, s.snapshot_date,")}),
arrivals AS (
  SELECT t.landed_at, max(l.snapshot_date) AS snapshot_date
  FROM (SELECT DISTINCT landed_at FROM listing_rows) t JOIN listing_rows l ON l.landed_at <= t.landed_at GROUP BY t.landed_at),
present AS (
  SELECT a.landed_at, a.snapshot_date, e.snapshot_date IS NOT NULL AS found, e.Selling_Price,
         avg(e.Selling_Price) OVER (PARTITION BY a.landed_at) AS mean_price
  FROM arrivals a LEFT JOIN enriched e ON e.snapshot_date = a.snapshot_date AND e.landed_at <= a.landed_at)
SELECT landed_at, snapshot_date, CAST(count(*) FILTER (found) AS BIGINT) AS enriched_rows, any_value(mean_price) AS mean_price,
       CAST(count(*) FILTER (Selling_Price > mean_price) AS BIGINT) AS published_rows,
       max(Selling_Price) FILTER (Selling_Price > mean_price) AS top_price
FROM present GROUP BY landed_at, snapshot_date
"""
