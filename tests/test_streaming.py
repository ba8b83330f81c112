"""Streaming jobs on small made-up snapshot files, with stops and restarts."""

import os

from pyspark.sql import functions as F
from phonefeed.streaming import events as event_streams

T0 = 1_780_000_000  # a modification time in 2026


def _line(brand, model, price, memory="4 GB"):
    return (brand, model, "Red", memory, "64 GB", "4.1", price, "99999")


def test_event_dedupe_and_hourly_counts(spark, work_dir):
    schema = "event_id string, bucket string, object_name string, generation bigint, size_bytes bigint, content_type string, event_type string, time_created timestamp, event_time timestamp"
    # Made-up notifications: a redelivery, a second generation, a marker and a metadata update.
    rows = [
        ("e1", "b", "mobiles/snapshot_date=2026-06-01/a.csv", 1, 100, "text/csv", "OBJECT_FINALIZE", "2026-06-01 02:10:00", "2026-06-01 02:10:01"),
        ("e1", "b", "mobiles/snapshot_date=2026-06-01/a.csv", 1, 100, "text/csv", "OBJECT_FINALIZE", "2026-06-01 02:10:00", "2026-06-01 02:10:01"),
        ("e2", "b", "mobiles/snapshot_date=2026-06-01/a.csv", 2, 150, None, "OBJECT_FINALIZE", "2026-06-01 02:50:00", "2026-06-01 05:00:00"),
        ("e3", "b", "mobiles/snapshot_date=2026-06-01/_SUCCESS", 1, 0, None, "OBJECT_FINALIZE", "2026-06-01 03:00:00", "2026-06-01 03:00:02"),
        ("e4", "b", "mobiles/snapshot_date=2026-06-01/a.csv", 2, 150, None, "OBJECT_METADATA_UPDATE", "2026-06-01 04:00:00", "2026-06-01 04:00:02"),
        ("e5", "b", "mobiles/snapshot_date=2026-06-08/b.csv", 1, 70, "text/csv", "OBJECT_FINALIZE", "2026-06-08 01:00:00", "2026-06-08 01:00:05"),
    ]
    source = os.path.join(work_dir, "events")
    for i, part in enumerate([rows[0:2], rows[2:5], rows[0:1] + rows[5:6]]):
        df = spark.createDataFrame(part, schema.replace("timestamp", "string"))
        df = df.withColumns({c: F.to_timestamp(c) for c in ("time_created", "event_time")})
        folder = os.path.join(source, f"batch{i}")
        df.coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (T0 + i, T0 + i))
    stream = event_streams.event_stream(spark, source + "/*", schema, max_files_per_trigger=1)
    unique = event_streams.stream_event_dedupe(spark, stream, os.path.join(work_dir, "u"), os.path.join(work_dir, "ck1"))
    assert sorted(r[0] for r in unique.collect()) == ["e1", "e2", "e3", "e4", "e5"]
    stream = event_streams.event_stream(spark, source + "/*", schema, max_files_per_trigger=1)
    hourly = event_streams.stream_file_counts_hourly(spark, stream, os.path.join(work_dir, "h"), os.path.join(work_dir, "ck2"))
    got = {str(r[0]): (r[1], r[2]) for r in hourly.collect()}
    assert got == {"2026-06-01 02:00:00": (2, 250), "2026-06-08 01:00:00": (1, 70)}
