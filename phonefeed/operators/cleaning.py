"""Cleaning: landed listing lines to typed staging rows.

Order matters: exact repeats are removed first (on every landed column), then rows
without Memory or Storage are dropped, then text is trimmed and prices parsed. Rows that
become equal only after trimming therefore all stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonefeed.functions.prices import parse_price_typed
from phonefeed.functions.text import trim_spaces

TRIMMED_COLUMNS = ["Brand", "Model", "Color"]
REQUIRED_COLUMNS = ["Memory", "Storage"]
PRICE_COLUMNS = ["Selling_Price", "Original_Price"]
STAGING_COLUMNS = [
    "snapshot_date",
    "Brand",
    "Model",
    "Color",
    "Memory",
    "Storage",
    "Selling_Price",
    "Original_Price",
]


# Rows that one partition gets, on average, where a task keeps its rows in memory.
PARTITION_ROWS = 500_000


def _partition_number(df: DataFrame, rows: int) -> list[int]:
    """Partitions that ``rows`` rows need; none if they are no more than cores, where Spark chooses."""
    needed = -(-rows // PARTITION_ROWS)
    return [needed] if needed > df.sparkSession.sparkContext.defaultParallelism else []


def spread_rows(df: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """Bring rows equal in ``columns`` together, in partitions that do not grow with the table.

    ``rows`` is the number of rows of ``df``. As long as they give no more partitions than
    there are cores, Spark chooses the number.
    """
    return df.repartition(*_partition_number(df, rows), *[F.col(f"`{c}`") for c in columns])


def sort_rows(df: DataFrame, order: list[Column], rows: int) -> DataFrame:
    """Sort the whole table in partitions that do not grow with it, so that each is sorted in memory.

    ``rows`` is the number of rows of ``df``, or an upper bound.
    """
    number = _partition_number(df, rows)
    return df.repartitionByRange(*number, *order).sortWithinPartitions(*order) if number else df.orderBy(*order)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL), keeping one of each.

    Rows are spread by all their columns first and compared only within a partition. Most
    landed lines occur once, so comparing them before the shuffle too would hold nearly a
    whole input split in memory without removing much. ``df`` is counted at once, so it
    should be a stored table or a filter on one.
    """
    return spread_rows(df, df.columns, df.count()).dropDuplicates()


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows where every column in ``columns`` is non-NULL ('' passes, NaN passes)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def trim_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim leading and trailing U+0020 spaces of the given text columns in place."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def lenient_int(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse the given columns to 32-bit integers under the lenient price rule."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: parse_price_typed(c, types[c]) for c in columns})


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep and order ``columns``."""
    return df.select(*columns)


def clean_listings(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows from landed lines.

    Output columns: snapshot_date (when the input has it), Brand, Model, Color (trimmed of
    spaces), Memory, Storage (unchanged), Selling_Price, Original_Price (32-bit integers),
    then any ``keep`` columns of the landed lines (they must be functions of the landed
    columns, such as :func:`line_salt`, so that they do not change which lines are repeats).
    """
    return clean_distinct(dedupe_rows(landing), keep)


def clean_distinct(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`clean_listings` for landed lines that hold no repeats."""
    kept = require_not_null(landing, REQUIRED_COLUMNS)
    typed = lenient_int(trim_columns(kept, TRIMMED_COLUMNS), PRICE_COLUMNS)
    columns = [c for c in STAGING_COLUMNS if c in landing.columns]
    return project_columns(typed, columns + list(keep))


SALT = "_salt"


def line_salt(landing: DataFrame) -> DataFrame:
    """Add a hash of every landed column: distinct landed lines get (almost surely) distinct
    salts, so staging rows that become identical after cleaning can still be told apart
    when they are range-partitioned for a sorted write."""
    return landing.withColumn(SALT, F.xxhash64(*[F.col(f"`{c}`") for c in landing.columns]))


def duck_price(column: str) -> str:
    """The lenient price rule as a DuckDB expression over ``column``."""
    ws = r"[\x00-\x20\x7f]*"
    return (
        f"CASE WHEN regexp_full_match({column}, '{ws}[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+){ws}') "
        f"THEN TRY_CAST(regexp_extract({column}, '^{ws}([+-]?)', 1) "
        f"|| coalesce(nullif(regexp_extract({column}, '^{ws}[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"
    )


def staging_sql(source: str = "listing_rows") -> str:
    """Reference SQL (DuckDB): the staging rows cleaned from the relation ``source``."""
    return f"""
SELECT snapshot_date,
       trim(Brand, ' ') AS Brand,
       trim(Model, ' ') AS Model,
       trim(Color, ' ') AS Color,
       Memory,
       Storage,
       {duck_price("Selling_Price")} AS Selling_Price,
       {duck_price("Original_Price")} AS Original_Price
FROM (SELECT DISTINCT * FROM {source})
WHERE Memory IS NOT NULL AND Storage IS NOT NULL
"""


# Reference SQL (DuckDB): the staging rows cleaned from ``listing_rows``.
STAGING_ROWS_SQL = staging_sql()

# Reference SQL (DuckDB): the enriched rows, staging joined to the lookup by exact brand.
ENRICHED_ROWS_SQL = """
SELECT s.snapshot_date, s.Brand, s.Model, s.Color, s.Storage, s.Selling_Price, b.OS_Type, b.Best_Place_to_Buy
FROM staging s JOIN brand_specs b ON s.Brand = b.Brand
"""

# Reference SQL (DuckDB): published rows, enriched rows above the mean enriched price.
CONSUME_ROWS_SQL = """
SELECT * FROM enriched WHERE Selling_Price > (SELECT avg(Selling_Price) FROM enriched)
"""


def with_staging(sql: str, source: str = "listing_rows", **ctes: str) -> str:
    """Prefix a DuckDB query with the staging, enriched and consume CTEs (and ``ctes``)."""
    parts = [f"staging AS ({staging_sql(source)})", f"enriched AS ({ENRICHED_ROWS_SQL})", f"consume AS ({CONSUME_ROWS_SQL})"]
    parts += [f"{name} AS ({body})" for name, body in ctes.items()]
    return "WITH " + ",\n".join(parts) + "\n" + sql


CLEAN_LISTINGS_SQL = with_staging("SELECT * FROM staging")
