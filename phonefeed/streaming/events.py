"""Structured Streaming jobs over the bucket notification stream.

Notifications are delivered at least once and out of order. Deduplication keeps the seen
keys in the query's state store (checkpointed), without a watermark, because copies of a
notification may arrive arbitrarily far apart; for large key counts configure the
RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phonefeed.operators.delivery import csv_finalize_events
from phonefeed.sources.store import TableStore
from phonefeed.streaming.files import run_to_end, sink_has_commits
from phonefeed.sources.tables import EVENT_COLUMNS

MICROS_PER_HOUR = 3_600_000_000


def event_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Notifications arriving as Parquet files in ``source``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def stream_event_dedupe(spark: SparkSession, events: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Write each notification once (by event_id), however late its copies arrive."""
    unique = events.dropDuplicates(["event_id"]).select(*EVENT_COLUMNS)
    query = (
        unique.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    run_to_end(query)
    if not sink_has_commits(spark, sink):
        return spark.createDataFrame([], events.schema).select(*EVENT_COLUMNS)
    return spark.read.parquet(sink).select(*EVENT_COLUMNS)


def hour_start(c: str) -> Column:
    """Timestamp truncated to the hour in UTC, whatever the session time zone."""
    micros = F.unix_micros(F.col(c))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)).cast("long") * F.lit(MICROS_PER_HOUR))


def stream_file_counts_hourly(spark: SparkSession, events: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Newly written CSV objects and their bytes per hour of creation, late notifications included.

    Items are distinct (object_name, generation) pairs; the hourly totals are a stateful
    aggregation in complete mode, republished as a table after every micro-batch.
    """
    store = TableStore(spark, root)
    items = csv_finalize_events(events).dropDuplicates(["object_name", "generation"])
    hourly = items.groupBy(hour_start("time_created").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("object_count"), F.sum("size_bytes").cast("long").alias("bytes")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, "file_counts_hourly")

    query = (
        hourly.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if not store.exists("file_counts_hourly"):
        return spark.createDataFrame([], "hour_start timestamp, object_count bigint, bytes bigint")
    return store.read("file_counts_hourly")


# Reference SQL (DuckDB) for the final results of the notification streams, over upload_events.
UNIQUE_EVENTS_SQL = "SELECT DISTINCT * FROM upload_events"
HOURLY_FILE_COUNTS_SQL = """
WITH items AS (
  SELECT DISTINCT object_name, generation, time_created, size_bytes FROM upload_events
  WHERE event_type = 'OBJECT_FINALIZE' AND suffix(object_name, '.csv'))
SELECT to_timestamp(floor(epoch_us(time_created) / 3600000000) * 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS object_count, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM items GROUP BY 1
"""
