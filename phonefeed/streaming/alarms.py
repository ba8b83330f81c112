"""Alarms over arriving data: files and notifications that miss each other, and new lowest prices.

A stopped job restarts from its checkpoint without losing or repeating an alarm: one keeps its
state in Spark's state store and writes through the file sink, the other keys everything it
writes by the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonefeed.operators.cleaning import REQUIRED_COLUMNS, TRIMMED_COLUMNS, duck_price, lenient_int, require_not_null, spread_rows, trim_columns
from phonefeed.operators.history import LISTING_KEY, PRICE
from phonefeed.sources.store import path_exists
from phonefeed.streaming.files import run_to_end, sink_has_commits

# How far rows of one stream may be behind its newest row; alarms wait for this long.
LATENESS = "1 minute"


def missing_partners(lines: DataFrame, events: DataFrame, limit: str = "1 hour") -> DataFrame:
    """Landed files without a notification within ``limit`` of landing, and the other way round.

    ``lines`` streams landed lines (source_file, landed_at), ``events`` bucket notifications;
    only those of written CSV objects count. Lines of one file and repeated notifications
    raise one alarm. An alarm is raised when both streams have passed the limit. A row whose
    name is NULL raises none but moves its stream's clock, so quiet streams can be closed.
    """
    files = (
        lines.select(F.col("source_file").alias("file"), "landed_at")
        .withWatermark("landed_at", LATENESS)
        .dropDuplicates(["file", "landed_at"])
    )
    written = (F.col("event_type") == "OBJECT_FINALIZE") & F.col("object_name").endswith(".csv")
    notices = (
        events.where(written | F.col("object_name").isNull())
        .select("object_name", "event_time")
        .withWatermark("event_time", LATENESS)
        .dropDuplicates(["object_name", "event_time"])
    )
    near = F.expr(f"event_time >= landed_at - INTERVAL {limit} AND event_time <= landed_at + INTERVAL {limit}")
    joined = files.join(notices, (F.col("file") == F.col("object_name")) & near, "full_outer")
    alone = joined.where("(file IS NULL) <> (object_name IS NULL)")
    return alone.select(
        F.coalesce("file", "object_name").alias("object_name"),
        F.when(F.col("file").isNotNull(), "no_notification").otherwise("no_file").alias("issue"),
        F.when(F.col("file").isNotNull(), F.col("landed_at")).otherwise(F.col("event_time")).alias("since"),
    )


def store_alarms(alarms: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append the alarms of everything that has arrived to ``path``; returns all stored alarms."""
    spark = alarms.sparkSession
    sink = alarms.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    run_to_end(sink.trigger(availableNow=True).start(path))
    return spark.read.schema(alarms.schema).parquet(path) if sink_has_commits(spark, path) else spark.createDataFrame([], alarms.schema)


LOW_COLUMNS = ", ".join(f"{c} string" for c in LISTING_KEY) + ", landed_at timestamp, price int, previous_low int"


def store_new_lows(lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Arrivals at which a listing is cheaper than at every earlier one, over all that has arrived.

    ``lines`` streams landed lines in order of landed_at. A listing is known by its key
    (Brand, Model, Color, Memory, Storage as cleaned, NULL equal to NULL). First arrivals and
    equal prices raise no alert.

    Below ``root`` each micro-batch adds only the listings that are new or became cheaper, so
    the same rows are the alerts and the lowest prices that later batches compare with. A
    batch that is replayed after a stop replaces its own rows and reads none but earlier ones.
    """
    spark, steps = lines.sparkSession, f"{root.rstrip('/')}/lows"
    history = Window.partitionBy(*LISTING_KEY).orderBy(F.asc_nulls_first("landed_at")).rowsBetween(Window.unboundedPreceding, -1)

    def record(batch: DataFrame, batch_id: int) -> None:
        kept = require_not_null(batch, REQUIRED_COLUMNS).select(*LISTING_KEY, "landed_at", PRICE)
        priced = lenient_int(trim_columns(kept, TRIMMED_COLUMNS), [PRICE]).where(F.col(PRICE) > 0)
        prices, rows = priced.withColumnRenamed(PRICE, "price"), batch.count()
        if path_exists(batch.sparkSession, steps):
            earlier = batch.sparkSession.read.schema(f"{LOW_COLUMNS}, batch long").parquet(steps).where(F.col("batch") < batch_id)
            rows += earlier.count()
            prices = prices.unionByName(earlier.select(*LISTING_KEY, F.lit(None).cast("timestamp").alias("landed_at"), "price"))
        # One shuffle by listing serves the lowest price of each arrival and the look back.
        lowest = spread_rows(prices, LISTING_KEY, rows).groupBy(*LISTING_KEY, "landed_at").agg(F.min("price").alias("price"))
        compared = lowest.withColumn("previous_low", F.min("price").over(history)).where("landed_at IS NOT NULL")
        compared.where("previous_low IS NULL OR price < previous_low").write.mode("overwrite").parquet(f"{steps}/batch={batch_id}")

    run_to_end(lines.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if not path_exists(spark, steps):
        return spark.createDataFrame([], LOW_COLUMNS)
    return spark.read.schema(LOW_COLUMNS).parquet(steps).where("previous_low IS NOT NULL").drop("batch")


# Reference SQL (DuckDB) for the stored alarms once both streams have ended.
MISSING_PARTNERS_SQL = """
WITH files AS (SELECT DISTINCT source_file AS name, landed_at AS t FROM listing_rows),
notices AS (SELECT DISTINCT object_name AS name, event_time AS t FROM upload_events
            WHERE event_type = 'OBJECT_FINALIZE' AND object_name LIKE '%.csv')
SELECT name AS object_name, 'no_notification' AS issue, t AS since FROM files f WHERE NOT EXISTS
  (SELECT 1 FROM notices n WHERE n.name = f.name AND n.t BETWEEN f.t - INTERVAL 1 HOUR AND f.t + INTERVAL 1 HOUR)
UNION ALL
SELECT name, 'no_file', t FROM notices n WHERE NOT EXISTS
  (SELECT 1 FROM files f WHERE n.name = f.name AND n.t BETWEEN f.t - INTERVAL 1 HOUR AND f.t + INTERVAL 1 HOUR)
"""
_KEY = ", ".join(LISTING_KEY)
NEW_LOWS_SQL = f"""
WITH arrived AS (
  SELECT trim(Brand, ' ') AS Brand, trim(Model, ' ') AS Model, trim(Color, ' ') AS Color, Memory, Storage, landed_at, {duck_price(PRICE)} AS p
  FROM listing_rows WHERE Memory IS NOT NULL AND Storage IS NOT NULL),
prices AS (SELECT {_KEY}, landed_at, min(p) AS price FROM arrived WHERE p > 0 GROUP BY ALL),
lows AS (
  SELECT *, min(price) OVER (PARTITION BY {_KEY} ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
  FROM prices)
SELECT {_KEY}, landed_at, price, previous_low FROM lows WHERE price < previous_low
"""
