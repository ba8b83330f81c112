"""Best value: listings that no other listing beats on price, memory and storage together.

Listings are never compared with each other. They are first reduced to the lowest price per
pair of sizes; a pair is beaten when some pair at least as large costs no more. The lowest
price among larger pairs is found by splitting memory sizes into binary ranges, so that every
comparison is a running minimum inside one range and no range needs all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonefeed.functions.text import KEY_WHITESPACE
from phonefeed.operators.cleaning import STAGING_COLUMNS, with_staging
from phonefeed.operators.history import PRICE

SIZE_PATTERN = r"(?i)^([0-9]{1,6})(MB|GB|TB)\z"
MEGABYTES = {"MB": 1, "GB": 1024, "TB": 1024 * 1024}
# The largest readable size, 999999 TB, is below 2 to this power (in MB).
SIZE_BITS = 40


def size_in_mb(column: str) -> Column:
    """Megabytes of a size text such as '6 GB', white space and case ignored; NULL if unreadable."""
    text = F.translate(column, KEY_WHITESPACE, "")
    unit = F.upper(F.regexp_extract(text, SIZE_PATTERN, 2))
    factor = F.coalesce(*[F.when(unit == name, F.lit(size)) for name, size in MEGABYTES.items()])
    return F.when(text.rlike(SIZE_PATTERN), F.regexp_extract(text, SIZE_PATTERN, 1).try_cast("long") * factor)


def unbeaten_sizes(offers: DataFrame) -> DataFrame:
    """``(memory_mb, storage_mb, price)`` of all size pairs that no other pair beats."""
    pairs = offers.groupBy("memory_mb", "storage_mb").agg(F.min(PRICE).alias("price"))
    # Two sizes differ first at one binary digit; the larger has a 1 there and equal digits before.
    digit = F.explode(F.sequence(F.lit(0), F.lit(SIZE_BITS - 1))).alias("digit")
    ranged = pairs.select("*", digit).withColumns(
        {
            "range": F.expr("shiftright(memory_mb, digit + 1)"),
            "larger": F.expr("shiftright(memory_mb, digit) % 2 = 1"),
        }
    )
    no_smaller = Window.partitionBy("digit", "range").orderBy(F.desc("storage_mb")).rangeBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("rival", F.min(F.when(F.col("larger"), F.col("price"))).over(no_smaller))
    by_memory = ranged.groupBy("memory_mb", "storage_mb", "price").agg(F.min(F.when(~F.col("larger"), F.col("rival"))).alias("rival"))
    more_storage = Window.partitionBy("memory_mb").orderBy(F.desc("storage_mb")).rowsBetween(Window.unboundedPreceding, -1)
    rival = F.least("rival", F.min("price").over(more_storage))  # least() skips NULLs
    return by_memory.withColumn("rival", rival).where("rival IS NULL OR rival > price").drop("rival")


def with_sizes(staging: DataFrame) -> DataFrame:
    """Staging rows with a price above 0 and readable sizes, as memory_mb and storage_mb."""
    sized = staging.withColumns({"memory_mb": size_in_mb("Memory"), "storage_mb": size_in_mb("Storage")})
    return sized.where(f"{PRICE} > 0 AND memory_mb IS NOT NULL AND storage_mb IS NOT NULL")


def best_value(sized: DataFrame) -> DataFrame:
    """Rows of :func:`with_sizes` that no other row beats; equal rows do not beat each other.

    ``sized`` is read twice, so it should be a stored table.
    """
    best = unbeaten_sizes(sized).withColumnRenamed("price", PRICE)
    return sized.join(best, ["memory_mb", "storage_mb", PRICE], "left_semi").select(*STAGING_COLUMNS, "memory_mb", "storage_mb")


def _duck_size(column: str) -> str:
    text = f"upper(translate({column}, '{KEY_WHITESPACE}', ''))"
    units = " ".join(f"WHEN '{name}' THEN {size}" for name, size in MEGABYTES.items())
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,6}}(MB|GB|TB)') "
        f"THEN CAST(regexp_extract({text}, '^[0-9]+') AS BIGINT) * CASE right({text}, 2) {units} END END"
    )


# Reference SQL (DuckDB): unbeaten listings of the newest snapshot, comparing every two rows.
BEST_VALUE_SQL = with_staging(
    "SELECT * FROM sized a WHERE NOT EXISTS (SELECT 1 FROM sized b WHERE b.Selling_Price <= a.Selling_Price "
    "AND b.memory_mb >= a.memory_mb AND b.storage_mb >= a.storage_mb AND (b.Selling_Price < a.Selling_Price "
    "OR b.memory_mb > a.memory_mb OR b.storage_mb > a.storage_mb))",
    source="(SELECT * FROM listing_rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_rows))",
    sized=f"SELECT * FROM (SELECT *, {_duck_size('Memory')} AS memory_mb, {_duck_size('Storage')} AS storage_mb FROM staging) "
    "WHERE Selling_Price > 0 AND memory_mb IS NOT NULL AND storage_mb IS NOT NULL",
)
