"""Product clustering: listing spellings that denote the same product.

Spellings differ by case, padding (spaces, tabs, U+00A0), doubled spaces, spacing inside
units ('4GB' and '4 GB') and by long listing titles that append the colour in brackets
and a marketing description to the model name. A product key removes those differences:

- brand: surrounding white space removed, lower-cased;
- model: a title's text before its bracketed colour, white space runs collapsed to one
  space, trimmed, lower-cased. A bracket names a colour when the feed has that colour or,
  where no bracket does, when it holds no digit and a description follows; others, as in
  'Z5 (5G)', belong to the model, also where a colour follows them;
- memory and storage: all white space removed, upper-cased.

Rows are reduced to distinct spellings with their row counts before anything else, so
the work is proportional to the number of spellings, and the cluster sizes come from a
second aggregation joined back by key (never a collected list per cluster).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonefeed.functions.text import whitespace_key

SPELLING_COLUMNS = ["Brand", "Model", "Memory", "Storage"]
_WS = r"[\s\u00a0]+"


def model_key(c: Column, colour: Column) -> Column:
    """Key of a model text; ``colour`` is its bracketed colour as written, or NULL."""
    base = F.when(colour.isNotNull(), F.call_function("substring_index", c, colour, F.lit(1))).otherwise(c)
    return F.lower(F.btrim(F.regexp_replace(base, _WS, " "), F.lit(" ")))


def unit_key(c: Column) -> Column:
    return F.upper(F.regexp_replace(c, _WS, ""))


def product_key(brand: Column, model: Column, memory: Column, storage: Column, colour: Column) -> Column:
    """One text key per product; NULL parts are kept as empty parts."""
    parts = [whitespace_key(brand), model_key(model, colour), unit_key(memory), unit_key(storage)]
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def product_clusters(staging: DataFrame) -> DataFrame:
    """One row per distinct spelling with its product key and cluster sizes.

    Columns: product_key, Brand, Model, Memory, Storage, row_count (rows of the spelling),
    cluster_spellings and cluster_rows (distinct spellings and rows of its product).
    Rows with NULL Model are left out: they name no product.
    """
    rows = staging.where(F.col("Model").isNotNull())
    colours = staging.select(whitespace_key(F.col("Color")).alias("name")).where("name != ''").distinct()
    counted = rows.groupBy(*SPELLING_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
    brackets = F.posexplode_outer(F.regexp_extract_all("Model", F.lit(r"\([^)]*\)"), F.lit(0))).alias("place", "bracket")
    named = counted.select("*", brackets).withColumn("name", whitespace_key(F.expr("substring(bracket, 2, length(bracket) - 2)")))
    known = named.join(colours.withColumn("known", F.lit(True)), "name", "left")
    first_colour = F.min(F.when(F.col("known"), F.struct("place", "bracket")))["bracket"].alias("colour")
    spellings = known.groupBy(*SPELLING_COLUMNS, "row_count").agg(first_colour)
    described = F.nullif(F.regexp_extract("Model", r"(\([^)\d]+\))\s+\S", 1), F.lit(""))
    spellings = spellings.withColumn("colour", F.coalesce("colour", described))
    spellings = spellings.withColumn("product_key", product_key(*[F.col(c) for c in SPELLING_COLUMNS], F.col("colour")))
    sizes = spellings.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("cluster_spellings"), F.sum("row_count").cast("long").alias("cluster_rows")
    )
    return spellings.join(sizes, "product_key", "inner").select(
        "product_key", *SPELLING_COLUMNS, "row_count", "cluster_spellings", "cluster_rows"
    )
