"""Alarm streams on small rows made up for the tests, with stops and restarts."""

import datetime as dt

from phonefeed.streaming import alarms
from phonefeed.streaming.events import event_stream

LINES = "source_file string, landed_at timestamp, Brand string, Model string, Color string, Memory string, Storage string, Selling_Price string"
EVENTS = "object_name string, event_type string, event_time timestamp"


def at(hour, minute=0):
    return dt.datetime(2026, 6, 1 + hour // 24, hour % 24, minute, tzinfo=dt.timezone.utc)


def arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_alarms_for_missing_partners_are_raised_once(spark, work_dir):
    written = "OBJECT_FINALIZE"
    lines = [[("a.csv", at(1)), ("a.csv", at(1)), ("alone.csv", at(2))], [("late.csv", at(5)), (None, at(30))]]
    events = [
        [("a.csv", written, at(2)), ("a.csv", written, at(2)), ("_SUCCESS", written, at(2)), ("b.csv", "OBJECT_METADATA_UPDATE", at(2))],
        [("late.csv", written, at(6, 1)), (None, None, at(30))],
    ]
    for run in (0, 1, 2):
        if run < 2:
            arrive(spark, [(*row, *[None] * 6) for row in lines[run]], LINES, f"{work_dir}/lines")
            arrive(spark, events[run], EVENTS, f"{work_dir}/events")
        streams = [event_stream(spark, f"{work_dir}/{name}", spark.createDataFrame([], schema).schema) for name, schema in (("lines", LINES), ("events", EVENTS))]
        stored = alarms.store_alarms(alarms.missing_partners(*streams), f"{work_dir}/alarms", f"{work_dir}/checkpoint")
    found = sorted((r["object_name"], r["issue"], r["since"].astimezone(dt.timezone.utc)) for r in stored.collect())
    assert found == [("alone.csv", "no_notification", at(2)), ("late.csv", "no_file", at(6, 1)), ("late.csv", "no_notification", at(5))]


def test_new_lows_compare_with_every_earlier_arrival(spark, work_dir):
    def line(hour, price, brand="A", memory="4 GB"):
        return ("f", at(hour), brand, "m", None, memory, "64 GB", price)

    batches = [
        [line(1, "100"), line(1, "90"), line(2, "90"), line(3, "80"), line(3, "80"), line(3, "85")],
        [line(4, "80"), line(5, "0"), line(5, "x"), line(6, "5", memory=None), line(7, " 79 ", brand=" A "), line(7, "1", brand=None)],
        [line(8, "2", brand=None), line(9, "0.5", brand=None), line(9, "78.9")],
    ]
    for run in range(4):
        if run < 3:
            arrive(spark, batches[run], LINES, f"{work_dir}/lines")
        stream = event_stream(spark, f"{work_dir}/lines", spark.createDataFrame([], LINES).schema)
        stored = alarms.store_new_lows(stream, f"{work_dir}/tables", f"{work_dir}/checkpoint")
    found = sorted((r["landed_at"].astimezone(dt.timezone.utc), r["Brand"], r["price"], r["previous_low"]) for r in stored.collect())
    assert found == [(at(3), "A", 80, 90), (at(7), "A", 79, 80), (at(9), "A", 78, 79)]


def test_arrivals_are_shuffled_once_by_listing(spark, work_dir, monkeypatch):
    spread = []
    monkeypatch.setattr(alarms, "spread_rows", lambda df, columns, rows: spread.append(rows) or df.repartition(3, *columns), raising=False)
    lines = [[("f", at(h), "A", "m", None, "4 GB", "64 GB", str(100 - h)) for h in (start, start + 1)] for start in (1, 3)]
    for rows in lines:
        arrive(spark, rows, LINES, f"{work_dir}/lines")
        stream = event_stream(spark, f"{work_dir}/lines", spark.createDataFrame([], LINES).schema)
        stored = alarms.store_new_lows(stream, f"{work_dir}/tables", f"{work_dir}/checkpoint")
    assert spread == [2, 4]  # the second batch is compared with the two lows of the first
    assert sorted((r["price"], r["previous_low"]) for r in stored.collect()) == [(96, 97), (97, 98), (98, 99)]
