"""Delivery checks: which files arrived, which arrived late, and whether notifications agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonefeed.operators.cleaning import with_staging
from phonefeed.sources.csv import snapshot_date_from_path

FINALIZE = "OBJECT_FINALIZE"
MICROS_PER_DAY = 86_400_000_000


def csv_finalize_events(events: DataFrame) -> DataFrame:
    """Notifications of a written object whose name ends in '.csv' (case-sensitive)."""
    return events.where((F.col("event_type") == FINALIZE) & F.col("object_name").endswith(".csv"))


def arrived_files(events: DataFrame) -> DataFrame:
    """One row per notified CSV object at its newest generation, redeliveries counted once."""
    once = csv_finalize_events(events).dropDuplicates(["event_id"])
    newest = F.max_by(F.struct("generation", "time_created", "size_bytes"), "generation")
    per_name = once.groupBy("object_name").agg(
        newest.alias("_newest"), F.count_distinct("generation").alias("versions")
    )
    return per_name.select(
        "object_name",
        F.col("_newest.generation").alias("generation"),
        F.col("_newest.time_created").alias("time_created"),
        F.col("_newest.size_bytes").alias("size_bytes"),
        snapshot_date_from_path(F.col("object_name")).alias("snapshot_date"),
        "versions",
    )


def landed_files(landing: DataFrame) -> DataFrame:
    """One row per landed file: snapshot_date, landed_at and its line count."""
    return landing.groupBy("source_file").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("line_count"),
    )


def late_files(landing: DataFrame) -> DataFrame:
    """Files that landed after some file of a later snapshot had already landed.

    Per snapshot date the earliest landing time is taken; a running minimum over the
    later dates (one row per date) gives the threshold each file is compared with.
    """
    files = landed_files(landing)
    per_date = files.groupBy("snapshot_date").agg(F.min("landed_at").alias("_first_landed"))
    later = Window.orderBy(F.col("snapshot_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    thresholds = per_date.withColumn("_later_first", F.min("_first_landed").over(later)).select(
        F.col("snapshot_date").alias("_d"), "_later_first"
    )
    joined = files.join(thresholds, files["snapshot_date"] == thresholds["_d"], "inner")
    late = joined.where(F.col("_later_first").isNotNull() & (F.col("landed_at") > F.col("_later_first")))
    days = F.floor(
        (F.unix_micros("landed_at") - F.unix_date("snapshot_date").cast("long") * F.lit(MICROS_PER_DAY))
        / F.lit(MICROS_PER_DAY)
    ).cast("int")
    return late.select("source_file", "snapshot_date", "landed_at", "line_count", days.alias("days_late"))


def reconcile_files_events(landing: DataFrame, events: DataFrame) -> DataFrame:
    """Names found only among landed files ('no_notification') or only among notified CSV files ('no_rows').

    Both sides are tagged and unioned, then one aggregation per name decides.
    """
    landed = landing.select(F.col("source_file").alias("object_name"), F.lit(1).alias("_landed"), F.lit(0).alias("_notified"))
    notified = csv_finalize_events(events).select("object_name", F.lit(0).alias("_landed"), F.lit(1).alias("_notified"))
    both = landed.unionByName(notified).groupBy("object_name").agg(
        F.max("_landed").alias("_l"), F.max("_notified").alias("_n")
    )
    issue = F.when((F.col("_l") == 1) & (F.col("_n") == 0), F.lit("no_notification")).when(
        (F.col("_l") == 0) & (F.col("_n") == 1), F.lit("no_rows")
    )
    return both.withColumn("issue", issue).where(F.col("issue").isNotNull()).select("object_name", "issue")


def snapshot_summary(landing: DataFrame, staging: DataFrame) -> DataFrame:
    """Per snapshot: files, lines, late files, staging rows and distinct staging brands."""
    delivered = landing.groupBy("snapshot_date").agg(
        F.count_distinct("source_file").alias("file_count"), F.count(F.lit(1)).alias("line_count")
    )
    late = late_files(landing).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("late_file_count"))
    cleaned = staging.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("staging_rows"), F.count_distinct("Brand").alias("brand_count")
    )
    out = delivered.join(late, "snapshot_date", "left").join(cleaned, "snapshot_date", "left")
    return out.select(
        "snapshot_date",
        "file_count",
        "line_count",
        F.coalesce("late_file_count", F.lit(0)).cast("long").alias("late_file_count"),
        F.coalesce("staging_rows", F.lit(0)).cast("long").alias("staging_rows"),
        F.coalesce("brand_count", F.lit(0)).cast("long").alias("brand_count"),
    )


# Reference SQL (DuckDB) for the delivery checks above, over listing_rows and upload_events.
_CSV_FINALIZE = f"event_type = '{FINALIZE}' AND suffix(object_name, '.csv')"
_FILES = (
    "SELECT source_file, min(snapshot_date) AS snapshot_date, min(landed_at) AS landed_at, "
    "CAST(count(*) AS BIGINT) AS line_count FROM listing_rows GROUP BY source_file"
)
_LATE = "EXISTS (SELECT 1 FROM files g WHERE g.snapshot_date > f.snapshot_date AND g.landed_at < f.landed_at)"
ARRIVED_FILES_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM upload_events WHERE {_CSV_FINALIZE}),
v AS (SELECT object_name, CAST(count(DISTINCT generation) AS BIGINT) AS versions FROM e GROUP BY object_name),
top AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY generation DESC) = 1)
SELECT top.object_name, generation, time_created, size_bytes,
       TRY_CAST(nullif(regexp_extract(top.object_name, 'snapshot_date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 1), '') AS DATE) AS snapshot_date,
       versions
FROM top JOIN v USING (object_name)
"""
LATE_FILES_SQL = f"""
WITH files AS ({_FILES})
SELECT source_file, snapshot_date, landed_at, line_count,
       CAST(floor((epoch_us(landed_at) - epoch_us(CAST(snapshot_date AS TIMESTAMP))) / 86400000000) AS INTEGER) AS days_late
FROM files f WHERE {_LATE}
"""
RECONCILE_FILES_EVENTS_SQL = f"""
WITH l AS (SELECT DISTINCT source_file AS n FROM listing_rows),
e AS (SELECT DISTINCT object_name AS n FROM upload_events WHERE {_CSV_FINALIZE})
SELECT n AS object_name, 'no_notification' AS issue FROM l WHERE n NOT IN (SELECT n FROM e)
UNION ALL
SELECT n AS object_name, 'no_rows' AS issue FROM e WHERE n NOT IN (SELECT n FROM l)
"""
SNAPSHOT_SUMMARY_SQL = with_staging(
    """
SELECT d.snapshot_date, d.file_count, d.line_count,
       CAST(coalesce(late.n, 0) AS BIGINT) AS late_file_count,
       CAST(coalesce(st.staging_rows, 0) AS BIGINT) AS staging_rows,
       CAST(coalesce(st.brand_count, 0) AS BIGINT) AS brand_count
FROM delivered d LEFT JOIN late USING (snapshot_date) LEFT JOIN st USING (snapshot_date)
""",
    files=_FILES,
    late=f"SELECT snapshot_date, count(*) AS n FROM files f WHERE {_LATE} GROUP BY snapshot_date",
    delivered="SELECT snapshot_date, CAST(count(DISTINCT source_file) AS BIGINT) AS file_count, "
    "CAST(count(*) AS BIGINT) AS line_count FROM listing_rows GROUP BY snapshot_date",
    st="SELECT snapshot_date, count(*) AS staging_rows, count(DISTINCT Brand) AS brand_count FROM staging GROUP BY snapshot_date",
)
