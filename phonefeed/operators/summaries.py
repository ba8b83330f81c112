"""Summaries of the staging rows: shares, variants, ratings, per-brand means and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonefeed.functions.prices import rating_value
from phonefeed.functions.text import trim_spaces
from phonefeed.operators.cleaning import REQUIRED_COLUMNS, STAGING_COLUMNS, dedupe_rows, require_not_null, spread_rows, with_staging
from phonefeed.operators.report import above_group_mean, group_stats_join

PRICE = "Selling_Price"


def brand_share_by_snapshot(staging: DataFrame) -> DataFrame:
    """Rows per (snapshot, brand) and their share of the snapshot's rows.

    The per-date total is a window over the already aggregated counts (one row per
    snapshot and brand), never over the listing rows.
    """
    counts = staging.groupBy("snapshot_date", "Brand").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy("snapshot_date"))
    return counts.withColumn("share", (F.col("row_count") / total).cast("double"))


def variant_mix(staging: DataFrame) -> DataFrame:
    """Rows per (Memory, Storage) pair exactly as written."""
    return staging.groupBy("Memory", "Storage").agg(F.count(F.lit(1)).alias("row_count"))


def model_variant_counts(staging: DataFrame) -> DataFrame:
    """Per (Brand, Model): distinct (Color, Memory, Storage) variants and rows.

    A NULL Color counts as one value (the triple is compared as a struct).
    """
    rows = staging.where(F.col("Brand").isNotNull() & F.col("Model").isNotNull())
    return rows.groupBy("Brand", "Model").agg(
        F.count_distinct(F.struct("Color", "Memory", "Storage")).alias("variant_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def rating_by_brand(landing: DataFrame) -> DataFrame:
    """Readable ratings per trimmed brand over the lines cleaning keeps."""
    kept = require_not_null(dedupe_rows(landing), REQUIRED_COLUMNS)
    rated = kept.select(trim_spaces("Brand").alias("Brand"), rating_value("Rating").alias("_rating"))
    return rated.groupBy("Brand").agg(
        F.count("_rating").alias("rated_count"),
        F.avg("_rating").cast("double").alias("mean_rating"),
    )


def above_brand_mean(staging: DataFrame) -> DataFrame:
    """Staging rows priced strictly above their brand's mean price (NULL Brand is a group)."""
    out = above_group_mean(staging, ["Brand"], PRICE, "brand_mean")
    return out.select(*[c for c in STAGING_COLUMNS if c in staging.columns], "brand_mean")


def price_outliers(
    staging: DataFrame,
    keys: tuple[str, ...] = ("Brand", "Model", "Storage"),
    min_group: int = 5,
    threshold: float = 3.5,
) -> DataFrame:
    """Rows whose price is far from its peer group by robust z-score.

    med is the group's median price (mean of the two middle values for an even count),
    mad the median absolute deviation from it, robust_z = (price - med) / (1.4826 mad).
    Medians are exact. They are computed from a per-group price histogram (repeated
    prices counted once with a frequency), so a hot group costs one row per distinct price.
    """
    keys = list(keys)
    priced = staging.where(F.col(PRICE).isNotNull())
    hist = priced.groupBy(*keys, PRICE).agg(F.count(F.lit(1)).alias("_f"))
    med = hist.groupBy(*keys).agg(
        F.sum("_f").alias("_m"),
        F.percentile(F.col(PRICE).cast("double"), 0.5, F.col("_f")).alias("group_median"),
    ).where(F.col("_m") >= min_group)
    dev = group_stats_join(hist, med, keys).withColumn("_dev", F.abs(F.col(PRICE) - F.col("group_median")))
    mad = dev.groupBy(*keys).agg(
        F.first("group_median").alias("group_median"),
        F.percentile("_dev", 0.5, F.col("_f")).alias("_mad"),
    ).where(F.col("_mad") > 0)
    scored = group_stats_join(priced, mad, keys).withColumn(
        "robust_z", (F.col(PRICE) - F.col("group_median")) / (F.lit(1.4826) * F.col("_mad"))
    )
    return scored.where(F.abs(F.col("robust_z")) > threshold).select(
        *[c for c in STAGING_COLUMNS if c in staging.columns], "group_median", "robust_z"
    )



def snapshot_quality_trend(staging: DataFrame, rows: int = 0) -> DataFrame:
    """Per snapshot: staging rows, repeated rows and NULLs of the columns that may be NULL.

    Identical rows are collapsed first, so the per-snapshot aggregation adds up weighted
    distinct rows: repeated_rows is rows minus distinct rows of that snapshot. ``rows`` is
    the number of staging rows, or an upper bound; partitions are sized by it.
    """
    cols = [c for c in STAGING_COLUMNS if c in staging.columns]
    distinct = spread_rows(staging, cols, rows).groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    nullable = ["Brand", "Model", "Color", "Selling_Price", "Original_Price"]
    return distinct.groupBy("snapshot_date").agg(
        F.sum("_c").cast("long").alias("staging_rows"),
        (F.sum("_c") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        *[
            F.sum(F.when(F.col(c).isNull(), F.col("_c")).otherwise(0)).cast("long").alias(f"null_{c.lower()}")
            for c in nullable
        ],
    )

CUBE_FILTERS = ["snapshot_date", "OS_Type", "Best_Place_to_Buy", "Storage"]


def dashboard_cube(enriched: DataFrame, filters: list[str] = CUBE_FILTERS, rows: int = 0) -> DataFrame:
    """Figures for every combination of values of every subset of ``filters``, totals included.

    ``filtered_by`` names the subset, as columns outside it are NULL and NULL is also a value.
    Rows are counted per phone model first, and each subset once more per model, so that
    distinct models are counted without gathering them, also for the grand total. Rows of a
    model are brought together once, which serves all subsets; ``rows`` is the number of
    enriched rows, or an upper bound, and sizes the partitions.
    """
    price, model = F.col("Selling_Price"), ["Brand", "Model"]
    figures = [F.sum("n").alias("n"), F.sum("priced").alias("priced"), F.sum("total").alias("total"), F.max("highest").alias("highest")]
    per_model = spread_rows(enriched, model, rows).groupBy(*filters, *model).agg(
        F.count(F.lit(1)).alias("n"), F.count(price).alias("priced"), F.sum(price.cast("long")).alias("total"), F.max(price).alias("highest")
    )
    subsets = [[c for i, c in enumerate(filters) if chosen >> i & 1] for chosen in range(1 << len(filters))]
    types = {f.name: f.dataType for f in enriched.schema.fields}
    sets = [
        F.struct(
            F.lit(",".join(subset)).alias("filtered_by"),
            *[(F.col(c) if c in subset else F.lit(None).cast(types[c])).alias(c) for c in filters],
        )
        for subset in subsets
    ]
    expanded = per_model.select(*model, "n", "priced", "total", "highest", F.inline(F.array(*sets)))
    cube = expanded.groupBy("filtered_by", *filters, *model).agg(*figures)
    return cube.groupBy("filtered_by", *filters).agg(
        F.sum("n").alias("listing_count"),
        F.count(F.lit(1)).alias("model_count"),
        F.when(F.sum("priced") > 0, F.sum("total").cast("double") / F.sum("priced")).alias("mean_price"),
        F.max("highest").alias("max_price"),
    )


# Reference SQL (DuckDB) for the summaries above, over listing_rows.
_RATING_SPACE = "[ \t\n\x0b\f\r\u00a0]"
_PEERS = "p.Brand IS NOT DISTINCT FROM g.Brand AND p.Model IS NOT DISTINCT FROM g.Model AND p.Storage IS NOT DISTINCT FROM g.Storage"
BRAND_SHARE_BY_SNAPSHOT_SQL = with_staging(
    "SELECT snapshot_date, Brand, CAST(count(*) AS BIGINT) AS row_count, "
    "CAST(count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS DOUBLE) AS share FROM staging GROUP BY 1, 2"
)
VARIANT_MIX_SQL = with_staging("SELECT Memory, Storage, CAST(count(*) AS BIGINT) AS row_count FROM staging GROUP BY 1, 2")
MODEL_VARIANT_COUNTS_SQL = with_staging(
    "SELECT Brand, Model, CAST(count(DISTINCT struct_pack(c := Color, m := Memory, s := Storage)) AS BIGINT) AS variant_count, "
    "CAST(count(*) AS BIGINT) AS row_count FROM staging WHERE Brand IS NOT NULL AND Model IS NOT NULL GROUP BY 1, 2"
)
RATING_BY_BRAND_SQL = f"""
WITH kept AS (
  SELECT trim(Brand, ' ') AS Brand,
         regexp_replace(Rating, '^{_RATING_SPACE}+|{_RATING_SPACE}+$', '', 'g') AS r
  FROM (SELECT DISTINCT * FROM listing_rows) WHERE Memory IS NOT NULL AND Storage IS NOT NULL),
v AS (
  SELECT Brand, CASE WHEN regexp_full_match(r, '[0-9]+(\\.[0-9]+)?') AND TRY_CAST(r AS DOUBLE) BETWEEN 0 AND 5
                     THEN TRY_CAST(r AS DOUBLE) END AS x FROM kept)
SELECT Brand, CAST(count(x) AS BIGINT) AS rated_count, CAST(avg(x) AS DOUBLE) AS mean_rating FROM v GROUP BY Brand
"""
ABOVE_BRAND_MEAN_SQL = with_staging(
    "SELECT s.*, a.m AS brand_mean FROM staging s "
    "JOIN (SELECT Brand, CAST(avg(Selling_Price) AS DOUBLE) AS m FROM staging GROUP BY Brand) a "
    "ON s.Brand IS NOT DISTINCT FROM a.Brand WHERE s.Selling_Price > a.m"
)
PRICE_OUTLIERS_SQL = with_staging(
    f"""
SELECT p.*, g.med AS group_median, (p.Selling_Price - g.med) / (1.4826 * d.mad) AS robust_z
FROM priced p JOIN med g ON {_PEERS} JOIN mad d ON {_PEERS.replace("g.", "d.")}
WHERE g.m >= 5 AND d.mad > 0 AND abs((p.Selling_Price - g.med) / (1.4826 * d.mad)) > 3.5
""",
    priced="SELECT * FROM staging WHERE Selling_Price IS NOT NULL",
    med="SELECT Brand, Model, Storage, count(*) AS m, quantile_cont(Selling_Price, 0.5) AS med FROM priced GROUP BY ALL",
    mad=f"SELECT p.Brand, p.Model, p.Storage, quantile_cont(abs(p.Selling_Price - g.med), 0.5) AS mad "
    f"FROM priced p JOIN med g ON {_PEERS} GROUP BY ALL",
)
SNAPSHOT_QUALITY_TREND_SQL = with_staging(
    "SELECT snapshot_date, CAST(sum(c) AS BIGINT) AS staging_rows, CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows, "
    + ", ".join(
        f"CAST(sum(CASE WHEN {c} IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_{c.lower()}"
        for c in ["Brand", "Model", "Color", "Selling_Price", "Original_Price"]
    )
    + " FROM distinct_rows GROUP BY snapshot_date",
    distinct_rows="SELECT *, count(*) AS c FROM staging GROUP BY ALL",
)
DASHBOARD_CUBE_SQL = with_staging(
    "SELECT concat_ws(',', "
    + ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CUBE_FILTERS)
    + f") AS filtered_by, {', '.join(CUBE_FILTERS)}, CAST(count(*) AS BIGINT) AS listing_count, "
    "CAST(count(DISTINCT (Brand, Model)) AS BIGINT) AS model_count, avg(Selling_Price) AS mean_price, max(Selling_Price) AS max_price "
    f"FROM enriched GROUP BY CUBE ({', '.join(CUBE_FILTERS)}) HAVING count(*) > 0"
)
