"""Batch jobs that store their layers: landing, staging, profile, enriched, consume.

Each job takes its inputs as DataFrames or paths and a :class:`TableStore` root, writes
whole tables (a failed write leaves the previous version readable) and returns the
stored result, read back from storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonefeed.operators import cleaning, enrich, history, quality, report, summaries
from phonefeed.operators import offers as offer_reports
from phonefeed.operators.ranking import price_order
from phonefeed.sources import csv as csv_source
from phonefeed.operators.cleaning import with_staging
from phonefeed.session import store_once
from phonefeed.sources.store import TableStore, path_exists

LANDING = "landing"
STAGING = "staging"
STAGING_QUALITY = "staging_quality"
ENRICHED = "enriched"
CONSUME = "consume"
TOP_ITEM = "top_item"
LOOKUP = "brand_specs"
QUARANTINE = "quarantine"
PASSING = "landing_passed"
CHECKED = "landing_checked"
CURRENT_LISTINGS = "listings_current"
WITHDRAWN = "withdrawn_files"
DECISIONS = "snapshot_decisions"
CUBE = "dashboard_cube"
# The tables that one refresh replaces together.
LAYERS = [LANDING, STAGING, STAGING_QUALITY, ENRICHED, CONSUME, TOP_ITEM]


def by_price(df: DataFrame):
    """Storage order: Selling_Price descending, ties by the other columns, then the salt.

    The other columns spread equal prices over writers; the salt, a function of each
    row's origin, also spreads a run of identical rows.
    """
    columns = [c for c in df.columns if c != cleaning.SALT]
    order = price_order(columns)
    return order + [F.col(cleaning.SALT)] if cleaning.SALT in df.columns else order


def file_position_salt(df: DataFrame) -> DataFrame:
    """Salt rows read from stored files by their file and position (deterministic)."""
    return df.withColumn(cleaning.SALT, F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def land_csv(spark: SparkSession, landing_root: str, store: TableStore, infer_types: bool = False) -> DataFrame:
    """Land every CSV snapshot file below ``landing_root`` into the landing table (replaced whole)."""
    if infer_types:
        rows = csv_source.read_listing_csv_typed(spark, landing_root)
    else:
        rows = csv_source.read_listing_csv(spark, landing_root)
    store.write(rows, LANDING)
    return store.read(LANDING)


def load_lookup(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """Load the brand lookup text file into the lookup table, key column named Brand1."""
    store.write(csv_source.read_brand_specs_file(spark, path, "Brand1"), LOOKUP)
    return store.read(LOOKUP)


def rebuild_lookup(offers: DataFrame, store: TableStore) -> DataFrame:
    """Replace the stored brand lookup by one whose retailers are the cheapest in real offers."""
    store.write(offer_reports.recommend_retailers(store.read(LOOKUP), offers), LOOKUP)
    return store.read(LOOKUP)


def clean(landing: DataFrame, store: TableStore) -> DataFrame:
    """Write the staging table (sorted by descending price) from landed lines."""
    store_staging(cleaning.dedupe_rows(landing), landing.count(), store)
    return store.read(STAGING)


def store_staging(lines: DataFrame, rows: int, store: TableStore) -> None:
    """Write the staging table from landed lines without repeats, at most ``rows`` of them."""
    staging = cleaning.clean_distinct(cleaning.line_salt(lines), keep=(cleaning.SALT,))
    store.write(cleaning.sort_rows(staging, by_price(staging), rows), STAGING, hidden=(cleaning.SALT,))


def profile(store: TableStore) -> DataFrame:
    """Profile the stored staging table and store the report. It never fails the run."""
    store.write(quality.quality_report(store.read(STAGING)), STAGING_QUALITY)
    return store.read(STAGING_QUALITY)


def store_enriched(staging: DataFrame, specs: DataFrame, store: TableStore) -> DataFrame:
    """Write the enriched table from staging rows and the lookup."""
    store.write(enrich.enrich_listings(staging, specs), ENRICHED)
    return store.read(ENRICHED)


def enrich_stage(store: TableStore, specs: DataFrame) -> DataFrame:
    """Write the enriched table from the stored staging table and the lookup."""
    return store_enriched(store.read(STAGING), specs, store)


def publish(store: TableStore) -> DataFrame:
    """Write the consume table (above-mean listings, sorted) and the top item."""
    enriched = file_position_salt(store.read(ENRICHED))
    consume = report.above_mean(enriched).select(*enrich.ENRICHED_COLUMNS, cleaning.SALT)
    store.write(cleaning.sort_rows(consume, by_price(consume), enriched.count()), CONSUME, hidden=(cleaning.SALT,))
    store.write(report.top_item(store.read(CONSUME)), TOP_ITEM)
    return store.read(CONSUME)


def refresh(landing: DataFrame, specs: DataFrame, store: TableStore) -> DataFrame:
    """Land, clean, profile, enrich and publish ``landing`` as given; every layer is stored.

    The new tables are released together at the end, so readers of released tables never see
    layers of two runs, and a failed run leaves them with the previous ones. The profile only
    reads the staging table, so it is made while the listings are enriched and published.
    """
    store.write(landing, LANDING)
    clean(store.read(LANDING), store)
    with ThreadPoolExecutor(1) as beside:
        profiled = beside.submit(inheritable_thread_target(store.spark)(profile), store)
        enrich_stage(store, specs)
        publish(store)
        profiled.result()
    store.release(LAYERS)
    return store.read_released(CONSUME)


def newest_snapshot(landing: DataFrame) -> DataFrame:
    """Lines of the greatest snapshot_date present, late files included."""
    newest = landing.agg(F.max("snapshot_date")).scalar()
    return landing.where(F.col("snapshot_date") == newest)


def listing_refresh(landing: DataFrame, specs: DataFrame, store: TableStore) -> DataFrame:
    """The whole refresh for the newest snapshot; returns the published rows without snapshot_date."""
    consume = refresh(newest_snapshot(landing), specs, store)
    return consume.drop("snapshot_date")


def withdraw_file(landing: DataFrame, specs: DataFrame, store: TableStore, source_file: str) -> DataFrame:
    """Restate every table as if ``source_file`` had never landed; returns the published rows.

    ``landing`` holds all landed lines. The file is remembered as withdrawn, together with
    those withdrawn before. Withdrawing it again, or a file that never landed, leaves the
    tables as they are. Until the restated tables are complete, readers of released tables
    see the previous ones.
    """
    before = [row[0] for row in store.read(WITHDRAWN).collect()] if store.exists(WITHDRAWN) else []
    landed = landing.where(F.col("source_file") == source_file).limit(1).count() > 0
    if source_file in before or not landed:
        return store.read_released(CONSUME).drop("snapshot_date")
    withdrawn = store.spark.createDataFrame([(name,) for name in [*before, source_file]], "source_file string")
    remaining = landing.join(F.broadcast(withdrawn), "source_file", "left_anti").select(landing.columns)
    published = listing_refresh(remaining, specs, store)
    store.write(withdrawn, WITHDRAWN)
    return published


def judge_snapshots(sizes: list[tuple]) -> list[tuple]:
    """``(date, staging_rows, accepted, shown)`` for ``(date, staging_rows)`` in date order.

    A snapshot is accepted if it has rows, and at least half as many as the last accepted one.
    """
    decisions, last, shown = [], 0, None
    for date, size in sizes:
        accepted = size > 0 and 2 * size >= last
        if accepted:
            last, shown = size, date
        decisions.append((date, size, accepted, shown))
    return decisions


def gated_refresh(landing: DataFrame, specs: DataFrame, store: TableStore) -> DataFrame:
    """Judge every snapshot by its size and publish the newest accepted one.

    Rows are counted before anything is enriched, and rejected snapshots are never enriched.
    All decisions are stored, with what each day's shown snapshot publishes. A run with the
    same decisions as the stored ones replaces no table.
    """
    staging = store_once(cleaning.clean_listings(landing), "judged-staging")
    sizes = landing.select("snapshot_date").distinct().join(
        staging.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n")), "snapshot_date", "left"
    )
    # One row per snapshot.
    decisions = judge_snapshots(sorted((row["snapshot_date"], row["n"] or 0) for row in sizes.collect()))
    schema = "snapshot_date date, staging_rows long, accepted boolean, shown_snapshot date"
    judged = store.spark.createDataFrame(decisions, schema)
    if store.exists(DECISIONS) and sorted(map(tuple, store.read(DECISIONS).select(judged.columns).collect())) == decisions:
        return store.read(DECISIONS)
    accepted = judged.where("accepted").select("snapshot_date")
    enriched = store_once(enrich.enrich_listings(staging.join(F.broadcast(accepted), "snapshot_date", "left_semi"), specs), "accepted-listings")
    published = report.premium_by_snapshot(enriched).groupBy(F.col("snapshot_date").alias("shown_snapshot")).agg(F.count(F.lit(1)).alias("n"))
    counted = judged.join(published, "shown_snapshot", "left").withColumn("published_rows", F.coalesce("n", F.lit(0)).cast("long"))
    if decisions and decisions[-1][3] is not None:
        refresh(landing.where(F.col("snapshot_date") == F.lit(decisions[-1][3])), specs, store)
    store.write(counted.select(*judged.columns, "published_rows"), DECISIONS)
    return store.read(DECISIONS)


def store_dashboard_cube(enriched: DataFrame, store: TableStore, rows: int = 0) -> DataFrame:
    """Replace the summary table behind the dashboard, from at most ``rows`` enriched rows."""
    store.write(summaries.dashboard_cube(enriched, rows=rows), CUBE)
    return store.read(CUBE)


def refresh_tables(spark: SparkSession, landing_path: str, specs_path: str, tables_root: str) -> DataFrame:
    """The whole refresh from table locations.

    ``landing_path`` holds the landed listing lines and ``specs_path`` the brand lookup
    (Parquet tables); every layer is written below ``tables_root``. Returns the published
    rows of the newest snapshot.
    """
    landing = spark.read.parquet(landing_path)
    specs = spark.read.parquet(specs_path)
    return listing_refresh(landing, specs, TableStore(spark, tables_root))


def quarantine(landing: DataFrame, store: TableStore) -> DataFrame:
    """Write lines cleaning would drop or whose price is unreadable (with a reason) to their
    own table, and clean the passing lines into the staging table.

    Repeats are removed once, in the stored table of checked lines that both parts read."""
    store.write(quality.with_reason(landing), CHECKED)
    failed, passed = quality.split_by_reason(store.read(CHECKED))
    store.write(failed, QUARANTINE)
    store.write(passed, PASSING)
    lines = store.read(PASSING)
    store_staging(lines, lines.count(), store)
    return store.read(QUARANTINE)


def write_staging_partitions(landing: DataFrame, path: str) -> None:
    """Write the whole staging table, partitioned by snapshot_date."""
    cleaning.clean_listings(landing).write.mode("overwrite").partitionBy("snapshot_date").parquet(path)


def snapshot_partition_overwrite(spark: SparkSession, landing: DataFrame, path: str, date) -> DataFrame:
    """Rebuild staging partition ``date`` in place; build the table first if it is missing.

    Only that partition's folder is written, so all others keep their files. An empty result
    leaves the partition without rows. Without a ``date`` (an empty table) nothing is rebuilt.
    """
    if not path_exists(spark, path):
        write_staging_partitions(landing, path)
    if date is not None:
        staging = cleaning.clean_listings(landing.where(F.col("snapshot_date") == F.lit(date)))
        staging.drop("snapshot_date").write.mode("overwrite").parquet(f"{path}/snapshot_date={date}")
    return spark.read.parquet(path).select(*cleaning.STAGING_COLUMNS)


def upsert_snapshots(staging: DataFrame, store: TableStore, dates: list) -> DataFrame:
    """Merge the given snapshots, in ascending date order, into the current-state table."""
    for date in sorted(dates):
        if store.exists(CURRENT_LISTINGS):
            current = store.read(CURRENT_LISTINGS)
        else:
            current = history.current_state(staging.where(F.lit(False)))
        merged = history.merge_snapshot(current, staging.where(F.col("snapshot_date") == F.lit(date)))
        store.write(merged, CURRENT_LISTINGS)
    return store.read(CURRENT_LISTINGS)


def seed_current_state(staging: DataFrame, store: TableStore, before) -> DataFrame:
    """Build the current-state table from every snapshot older than ``before`` in one pass.

    The rows are brought together by listing once, for both their snapshots and their state."""
    older = staging.where(F.col("snapshot_date") < F.lit(before))
    store.write(history.current_state(cleaning.spread_rows(older, history.LISTING_KEY, older.count())), CURRENT_LISTINGS)
    return store.read(CURRENT_LISTINGS)


# Reference SQL (DuckDB): the published rows of the newest snapshot, as the refresh writes them.
LISTING_REFRESH_SQL = with_staging(
    "SELECT Brand, Model, Color, Storage, Selling_Price, OS_Type, Best_Place_to_Buy FROM consume",
    source="(SELECT * FROM listing_rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_rows))",
)
# Reference SQL (DuckDB): the staging table after a partition rebuild equals cleaning everything.
SNAPSHOT_PARTITION_OVERWRITE_SQL = cleaning.CLEAN_LISTINGS_SQL
# Reference SQL (DuckDB): the current-state table after merging every snapshot.
LISTING_UPSERT_SQL = history.LISTING_UPSERT_SQL
# Reference SQL (DuckDB): quarantined lines with their reasons.
QUARANTINE_LISTINGS_SQL = quality.QUARANTINE_LISTINGS_SQL
# Reference SQL (DuckDB): the published rows once the newest snapshot's last file is withdrawn.
_LAST_FILE = (
    "SELECT source_file FROM listing_rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_rows) "
    "ORDER BY landed_at DESC, source_file DESC LIMIT 1"
)
_REMAINING = f"(SELECT * FROM listing_rows WHERE source_file <> ({_LAST_FILE}))"
WITHDRAWN_FILE_SQL = with_staging(
    "SELECT Brand, Model, Color, Storage, Selling_Price, OS_Type, Best_Place_to_Buy FROM consume",
    source=f"(SELECT * FROM {_REMAINING} WHERE snapshot_date = (SELECT max(snapshot_date) FROM {_REMAINING}))",
)
# Reference SQL (DuckDB): the decision about every snapshot, walking through them in date order.
GATED_REFRESH_SQL = with_staging(
    "SELECT w.snapshot_date, w.n AS staging_rows, w.accepted, w.shown AS shown_snapshot, "
    "CAST(coalesce(p.n, 0) AS BIGINT) AS published_rows FROM walk w LEFT JOIN published p ON p.snapshot_date = w.shown WHERE w.i > 0",
    sizes="SELECT d.snapshot_date, count(s.snapshot_date) AS n, row_number() OVER (ORDER BY d.snapshot_date) AS i "
    "FROM (SELECT DISTINCT snapshot_date FROM listing_rows) d LEFT JOIN staging s USING (snapshot_date) GROUP BY d.snapshot_date",
    walk="SELECT 0::BIGINT AS i, NULL::DATE AS snapshot_date, 0::BIGINT AS n, false AS accepted, NULL::DATE AS shown, 0::BIGINT AS last "
    "UNION ALL SELECT s.i, s.snapshot_date, s.n, s.n > 0 AND 2 * s.n >= w.last, "
    "CASE WHEN s.n > 0 AND 2 * s.n >= w.last THEN s.snapshot_date ELSE w.shown END, "
    "CASE WHEN s.n > 0 AND 2 * s.n >= w.last THEN s.n ELSE w.last END FROM walk w JOIN sizes s ON s.i = w.i + 1",
    published="SELECT snapshot_date, count(*) AS n FROM (SELECT *, avg(Selling_Price) OVER (PARTITION BY snapshot_date) AS m FROM enriched) "
    "WHERE Selling_Price > m GROUP BY ALL",
).replace("WITH ", "WITH RECURSIVE ", 1)
