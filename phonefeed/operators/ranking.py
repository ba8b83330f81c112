"""Rankings and top-k reports.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one task. The
global ranking here stays distributed:

1. The rows are stored once. Their position in the stored files tells identical rows apart,
   so a row repeated millions of times is spread over many partitions.
2. The stored rows are range-partitioned and sorted by the ranking order plus that position,
   and stored again, in files whose names follow the order.
3. A tiny aggregation gives the number of rows per file; the rows of all earlier files plus
   the position within its file are a row's rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonefeed.operators.cleaning import STAGING_COLUMNS, sort_rows, with_staging
from phonefeed.operators.report import ordered, preview, top_per_group
from phonefeed.session import run_dir, store_once

PRICE = "Selling_Price"
CHUNK_ROWS = 1_000_000


def global_row_number(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order`` (a row number, not a tied rank).

    ``order`` must order by every column of ``df`` so that only identical rows tie; those
    take consecutive positions. The result does not depend on the input partitioning. A
    sorted file holds at most ``chunk_rows`` rows.
    """
    rows = store_once(df, "rows-to-rank")
    placed = rows.withColumn("_position", F.col("_metadata.row_index"))
    order = [*order, F.col("_position")]
    if partitions:
        in_order = placed.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    else:
        in_order = sort_rows(placed, order, rows.count())
    path = run_dir(df.sparkSession, "ranked-rows")
    in_order.drop("_position").write.option("maxRecordsPerFile", chunk_rows).parquet(path)
    ranked = df.sparkSession.read.schema(df.schema).parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = ranked.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    starts = files.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    rank = (F.col("_before") + F.col("_row") + 1).alias(rank_col)
    return ranked.join(F.broadcast(starts), "_file").select(*df.columns, rank)


def price_order(columns: list[str]) -> list[Column]:
    """Selling_Price descending with NULLs last, then the other columns ascending, NULLs last."""
    return ordered(columns, PRICE)


def price_rank(staging: DataFrame) -> DataFrame:
    """Every staging row numbered 1..n by descending price (one global ranking)."""
    return global_row_number(staging, price_order(staging.columns), "rank")


def top_n(df: DataFrame, n: int = 20, rank_col: str = "rank") -> DataFrame:
    """The ``n`` most expensive rows with their positions 1..n in the price ranking."""
    out = preview(df, price_order(df.columns), n, rank_col)
    return out.withColumn(rank_col, F.col(rank_col).cast("long"))


def top_3_per_brand(staging: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most expensive rows of every brand (NULL Brand is one group)."""
    others = [c for c in staging.columns if c != "Brand"]
    return top_per_group(staging, ["Brand"], price_order(others), n, "brand_rank")


def discount_leaders(staging: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` listings with the deepest discount from list price, positions 1..n."""
    priced = staging.where(
        F.col(PRICE).isNotNull() & F.col("Original_Price").isNotNull() & (F.col("Original_Price") > 0)
    ).withColumn(
        "discount",
        (F.col("Original_Price").cast("double") - F.col(PRICE).cast("double")) / F.col("Original_Price").cast("double"),
    )
    others = [c for c in STAGING_COLUMNS if c in staging.columns and c != PRICE]
    order = [F.col("discount").desc_nulls_last(), F.col(PRICE).desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in others
    ]
    return preview(priced, order, n, "position")


# Reference SQL (DuckDB) for the rankings above, over listing_rows.
_STAGING_ORDER = "Selling_Price DESC NULLS LAST, " + ", ".join(
    f"{c} ASC NULLS LAST" for c in STAGING_COLUMNS if c != PRICE
)
PRICE_RANK_SQL = with_staging(f"SELECT *, CAST(row_number() OVER (ORDER BY {_STAGING_ORDER}) AS BIGINT) AS rank FROM staging")
TOP_N_LISTINGS_SQL = with_staging(
    f"SELECT *, CAST(row_number() OVER (ORDER BY {_STAGING_ORDER}) AS BIGINT) AS rank FROM staging QUALIFY rank <= 20"
)
TOP_3_PER_BRAND_SQL = with_staging(
    "SELECT *, CAST(row_number() OVER (PARTITION BY Brand ORDER BY Selling_Price DESC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in STAGING_COLUMNS if c not in (PRICE, "Brand"))
    + ") AS INTEGER) AS brand_rank FROM staging QUALIFY brand_rank <= 3"
)
DISCOUNT_LEADERS_SQL = with_staging(
    "SELECT *, CAST(row_number() OVER (ORDER BY discount DESC, Selling_Price DESC, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in STAGING_COLUMNS if c != PRICE)
    + ") AS INTEGER) AS position FROM ("
    "SELECT *, (CAST(Original_Price AS DOUBLE) - CAST(Selling_Price AS DOUBLE)) / CAST(Original_Price AS DOUBLE) AS discount "
    "FROM staging WHERE Selling_Price IS NOT NULL AND Original_Price IS NOT NULL AND Original_Price > 0) "
    "QUALIFY position <= 20"
)
