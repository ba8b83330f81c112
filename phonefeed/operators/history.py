"""Listing history across snapshots: differences, price changes, runs and current state.

A listing is identified by its key (Brand, Model, Color, Memory, Storage as in staging),
NULL equal to NULL. Every operator first reduces the rows to one row per key and
snapshot, so windows over a key's history hold at most one row per snapshot date, however
many listing rows a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonefeed.operators.cleaning import with_staging

PRICE = "Selling_Price"
LISTING_KEY = ["Brand", "Model", "Color", "Memory", "Storage"]


def snapshot_diff(staging: DataFrame, keys: list[str] = LISTING_KEY, dates: DataFrame | None = None) -> DataFrame:
    """Keys present in exactly one of the two newest snapshots: 'added' or 'removed'.

    One aggregation over the rows of the two dates; no join. ``dates`` may supply a
    cheaper relation with the same snapshot_date values as ``staging`` (such as the landed
    lines that pass cleaning's filter: removing repeats never removes a date), so finding
    the two dates does not need the de-duplicated table.
    """
    source = staging if dates is None else dates
    newest = source.agg(F.max("snapshot_date")).scalar()
    previous = source.where(F.col("snapshot_date") < newest).agg(F.max("snapshot_date")).scalar()
    rows = staging.where((F.col("snapshot_date") == newest) | (F.col("snapshot_date") == previous))
    flags = rows.groupBy(*keys).agg(
        F.max(F.col("snapshot_date") == newest).alias("_in_new"),
        F.max(F.coalesce(F.col("snapshot_date") == previous, F.lit(False))).alias("_in_old"),
    )
    change = F.when(F.col("_in_new") & ~F.col("_in_old"), F.lit("added")).when(
        ~F.col("_in_new") & F.col("_in_old"), F.lit("removed")
    )
    return flags.withColumn("change", change).where(F.col("change").isNotNull()).select(*keys, "change")


def lowest_price_per_snapshot(staging: DataFrame, keys: list[str] = LISTING_KEY) -> DataFrame:
    """One row per key and snapshot date with a price: the least non-NULL Selling_Price."""
    return (
        staging.where(F.col(PRICE).isNotNull())
        .groupBy(*keys, "snapshot_date")
        .agg(F.min(PRICE).alias("p"))
    )


def price_changes(staging: DataFrame, keys: list[str] = LISTING_KEY) -> DataFrame:
    """Every change of a key's lowest price from one priced snapshot to the next."""
    per_date = lowest_price_per_snapshot(staging, keys)
    w = Window.partitionBy(*keys).orderBy("snapshot_date")
    with_prev = per_date.withColumns(
        {"previous_date": F.lag("snapshot_date").over(w), "previous_price": F.lag("p").over(w)}
    )
    changed = with_prev.where(F.col("previous_price").isNotNull() & (F.col("p") != F.col("previous_price")))
    return changed.select(
        *keys,
        "snapshot_date",
        "previous_date",
        "previous_price",
        F.col("p").alias("price"),
        (F.col("p").cast("long") - F.col("previous_price").cast("long")).alias("change"),
    )


def listing_history(staging: DataFrame, keys: list[str] = LISTING_KEY) -> DataFrame:
    """Runs of consecutive priced snapshots at the same lowest price, one row per run."""
    per_date = lowest_price_per_snapshot(staging, keys)
    w = Window.partitionBy(*keys).orderBy("snapshot_date")
    starts = per_date.withColumn(
        "_new_run", F.when(F.lag("p").over(w).eqNullSafe(F.col("p")), 0).otherwise(1)
    ).withColumn("_run", F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = starts.groupBy(*keys, "_run").agg(
        F.first("p").alias(PRICE),
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
    )
    last = Window.partitionBy(*keys)
    return runs.withColumn("is_current", F.col("_run") == F.max("_run").over(last)).select(
        *keys, PRICE, "valid_from", "valid_to", "is_current"
    )


def price_index(staging: DataFrame, keys: list[str] = LISTING_KEY) -> DataFrame:
    """Chained price index per snapshot, from listings priced above 0 in it and the one before.

    ``link`` is the geometric mean of the matched listings' price ratios, each weighing once;
    ``price_index`` starts at 100 and is multiplied by each link, and stays where none match.
    Ratios are summed per pair of dates first, so the chain itself runs over one row per date.
    """
    per_date = lowest_price_per_snapshot(staging.where(F.col(PRICE) > 0), keys)
    history = Window.partitionBy(*keys).orderBy("snapshot_date")
    ratio = F.log(F.col("p") / F.lag("p").over(history))
    steps = per_date.select("snapshot_date", F.lag("snapshot_date").over(history).alias("since"), ratio.alias("ratio"))
    pairs = steps.groupBy("snapshot_date", "since").agg(F.count("ratio").alias("n"), F.avg("ratio").alias("ratio"))
    dates = pairs.groupBy("snapshot_date").agg(F.collect_list(F.struct("since", "n", "ratio")).alias("steps"))
    in_order = Window.orderBy("snapshot_date")
    before = dates.withColumn("before", F.lag("snapshot_date").over(in_order))
    matched = before.withColumn("step", F.get(F.filter("steps", lambda step: step["since"] == F.col("before")), F.lit(0)))
    chained = F.sum(F.coalesce("step.ratio", F.lit(0.0))).over(in_order)
    return matched.select(
        "snapshot_date",
        F.coalesce("step.n", F.lit(0)).cast("long").alias("matched_listings"),
        F.exp("step.ratio").alias("link"),
        (100 * F.exp(chained)).alias("price_index"),
    )


def real_discounts(staging: DataFrame, keys: list[str] = LISTING_KEY, days: int = 30) -> DataFrame:
    """Advertised discounts compared with the listing's lowest price of the ``days`` before.

    One row per key and snapshot whose list price is above its price. ``real_discount`` is
    negative where the price rose, and NULL where the listing had no earlier price.
    """
    per_date = staging.where(F.col(PRICE) > 0).groupBy(*keys, "snapshot_date").agg(
        F.min(PRICE).alias("price"), F.min("Original_Price").alias("list_price")
    )
    day = F.datediff("snapshot_date", F.lit("1970-01-01").cast("date"))
    prior = F.min("price").over(Window.partitionBy(*keys).orderBy(day).rangeBetween(-days, -1))
    discounted = per_date.withColumn("prior_price", prior).where("list_price > price")

    def discount(reference: str) -> Column:
        return (F.col(reference).cast("double") - F.col("price")) / F.col(reference)

    return discounted.select(
        *keys,
        "snapshot_date",
        "price",
        "list_price",
        discount("list_price").alias("advertised_discount"),
        "prior_price",
        discount("prior_price").alias("real_discount"),
    )


CURRENT_STATE_COLUMNS = LISTING_KEY + ["first_seen", "last_seen", "Selling_Price", "Original_Price"]


def snapshot_state(staging: DataFrame, keys: list[str] = LISTING_KEY) -> DataFrame:
    """Per key and snapshot: the least non-NULL Selling_Price and Original_Price."""
    return staging.groupBy(*keys, "snapshot_date").agg(
        F.min(PRICE).alias(PRICE), F.min("Original_Price").alias("Original_Price")
    )


def current_state(staging: DataFrame, keys: list[str] = LISTING_KEY) -> DataFrame:
    """Current-state table in one pass: what merging every snapshot in date order gives.

    first_seen and last_seen are the key's least and greatest snapshot; the prices are the
    least non-NULL ones among the key's rows of last_seen.
    """
    per_date = snapshot_state(staging, keys)
    latest = F.max_by(F.struct(PRICE, "Original_Price"), "snapshot_date")
    return per_date.groupBy(*keys).agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        latest.alias("_latest"),
    ).select(*keys, "first_seen", "last_seen", F.col(f"_latest.{PRICE}").alias(PRICE), F.col("_latest.Original_Price").alias("Original_Price"))


def merge_snapshot(current: DataFrame, snapshot_rows: DataFrame, keys: list[str] = LISTING_KEY) -> DataFrame:
    """Merge one snapshot's staging rows into the current-state table.

    New keys are inserted; existing keys get the snapshot's prices when the snapshot is
    not older than their last_seen, and first_seen/last_seen widen. Merging the same
    snapshot again gives the same table. This is a full outer join keyed by the listing
    key, NULL equal to NULL.
    """
    incoming = current_state(snapshot_rows, keys).select(
        *[F.col(k).alias(f"_n_{k}") for k in keys],
        F.col("first_seen").alias("_n_first"),
        F.col("last_seen").alias("_n_last"),
        F.col(PRICE).alias("_n_sp"),
        F.col("Original_Price").alias("_n_op"),
    )
    cond = F.lit(True)
    for k in keys:
        cond = cond & current[k].eqNullSafe(incoming[f"_n_{k}"])
    joined = current.join(incoming, cond, "full_outer")
    existing = F.col("last_seen").isNotNull()
    arriving = F.col("_n_last").isNotNull()
    newer = arriving & (~existing | (F.col("_n_last") >= F.col("last_seen")))
    out = [F.when(existing, F.col(k)).otherwise(F.col(f"_n_{k}")).alias(k) for k in keys]
    out += [
        F.least("first_seen", "_n_first").alias("first_seen"),
        F.greatest("last_seen", "_n_last").alias("last_seen"),
        F.when(newer, F.col("_n_sp")).otherwise(F.col(PRICE)).alias(PRICE),
        F.when(newer, F.col("_n_op")).otherwise(F.col("Original_Price")).alias("Original_Price"),
    ]
    return joined.select(*out)


# Reference SQL (DuckDB) for the history reports above, over listing_rows.
_KEY = ", ".join(LISTING_KEY)
_PER_DATE = f"SELECT {_KEY}, snapshot_date, min(Selling_Price) AS p FROM staging WHERE Selling_Price IS NOT NULL GROUP BY ALL"
SNAPSHOT_DIFF_SQL = with_staging(
    f"SELECT {_KEY}, CASE WHEN in_new THEN 'added' ELSE 'removed' END AS change FROM flags WHERE in_new <> in_old",
    newest="SELECT max(snapshot_date) AS d FROM staging",
    previous="SELECT max(snapshot_date) AS d FROM staging WHERE snapshot_date < (SELECT d FROM newest)",
    flags=f"SELECT {_KEY}, bool_or(snapshot_date = (SELECT d FROM newest)) AS in_new, "
    "bool_or(coalesce(snapshot_date = (SELECT d FROM previous), false)) AS in_old FROM staging GROUP BY ALL",
)
PRICE_CHANGES_SQL = with_staging(
    f"SELECT {_KEY}, snapshot_date, previous_date, previous_price, p AS price, "
    "CAST(p AS BIGINT) - previous_price AS change FROM w WHERE previous_price IS NOT NULL AND p <> previous_price",
    per_date=_PER_DATE,
    w=f"SELECT *, lag(snapshot_date) OVER k AS previous_date, lag(p) OVER k AS previous_price FROM per_date "
    f"WINDOW k AS (PARTITION BY {_KEY} ORDER BY snapshot_date)",
)
LISTING_HISTORY_SQL = with_staging(
    f"SELECT {_KEY}, Selling_Price, valid_from, valid_to, run = max(run) OVER (PARTITION BY {_KEY}) AS is_current FROM runs",
    per_date=_PER_DATE,
    starts=f"SELECT *, CASE WHEN lag(p) OVER k IS NOT DISTINCT FROM p THEN 0 ELSE 1 END AS new_run FROM per_date "
    f"WINDOW k AS (PARTITION BY {_KEY} ORDER BY snapshot_date)",
    numbered=f"SELECT *, sum(new_run) OVER (PARTITION BY {_KEY} ORDER BY snapshot_date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM starts",
    runs=f"SELECT {_KEY}, run, min(p) AS Selling_Price, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to "
    "FROM numbered GROUP BY ALL",
)
LISTING_UPSERT_SQL = with_staging(
    f"SELECT {_KEY}, first_seen, last_seen, sp AS Selling_Price, op AS Original_Price FROM seen WHERE snapshot_date = last_seen",
    per_date=f"SELECT {_KEY}, snapshot_date, min(Selling_Price) AS sp, min(Original_Price) AS op FROM staging GROUP BY ALL",
    seen=f"SELECT *, min(snapshot_date) OVER k AS first_seen, max(snapshot_date) OVER k AS last_seen FROM per_date "
    f"WINDOW k AS (PARTITION BY {_KEY})",
)
PRICE_INDEX_SQL = with_staging(
    "SELECT d.snapshot_date, CAST(coalesce(l.n, 0) AS BIGINT) AS matched_listings, exp(l.r) AS link, "
    "100 * exp(sum(coalesce(l.r, 0)) OVER (ORDER BY d.snapshot_date)) AS price_index FROM dates d LEFT JOIN links l USING (snapshot_date)",
    per_date=_PER_DATE.replace("IS NOT NULL", "> 0"),
    dates="SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS before FROM (SELECT DISTINCT snapshot_date FROM per_date)",
    links="SELECT d.snapshot_date, count(*) AS n, avg(ln(a.p / b.p)) AS r FROM dates d JOIN per_date a ON a.snapshot_date = d.snapshot_date "
    "JOIN per_date b ON b.snapshot_date = d.before AND " + " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in LISTING_KEY) + " GROUP BY 1",
)
REAL_DISCOUNTS_SQL = with_staging(
    f"SELECT {_KEY}, snapshot_date, price, list_price, (list_price - price) / list_price AS advertised_discount, prior_price, "
    "(prior_price - price) / prior_price AS real_discount FROM w WHERE list_price > price",
    per_date=f"SELECT {_KEY}, snapshot_date, min(Selling_Price) AS price, min(Original_Price) AS list_price FROM staging "
    "WHERE Selling_Price > 0 GROUP BY ALL",
    w=f"SELECT *, min(price) OVER (PARTITION BY {_KEY} ORDER BY snapshot_date "
    "RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_price FROM per_date",
)
