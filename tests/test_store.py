"""Table store: whole-table replacement, failed writes keep the previous version."""

import os

import pytest
from pyspark.sql import functions as F

from phonefeed.sources.store import TableStore


def test_overwrite_keeps_only_the_last_write(spark, work_dir):
    store = TableStore(spark, work_dir)
    store.write(spark.range(5), "t")
    store.write(spark.range(3).withColumn("x", F.lit("a")), "t")
    got = store.read("t")
    assert got.columns == ["id", "x"] and got.count() == 3


def test_failed_write_leaves_previous_table_readable(spark, work_dir):
    store = TableStore(spark, work_dir)
    store.write(spark.range(4), "t")
    failing = spark.range(10).withColumn("id", F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("boom"))))
    with pytest.raises(Exception):
        store.write(failing, "t")
    assert sorted(r[0] for r in store.read("t").collect()) == [0, 1, 2, 3]
    versions = sorted(os.listdir(os.path.join(work_dir, "t")))
    assert versions[0] == "v00000001"


def test_sorted_write_reads_back_in_order(spark, work_dir):
    store = TableStore(spark, work_dir)
    df = spark.range(1000).withColumn("p", (F.col("id") * 7919) % 1000)
    path = store.write(df.repartition(7), "t", order_by=[F.col("p").desc()])
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    values = []
    for f in files:
        values += [r[0] for r in spark.read.parquet(os.path.join(path, f)).select("p").collect()]
    assert values == sorted(values, reverse=True)


def test_missing_table_raises(spark, work_dir):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, work_dir).read("nothing")


def test_released_tables_stay_together_while_a_run_replaces_them(spark, work_dir):
    store = TableStore(spark, work_dir)
    for run in (1, 2):
        store.write(spark.range(run), "a")
        store.write(spark.range(run), "b")
        if run == 1:
            store.release(["a", "b"])
    assert store.read_released("a").count() == store.read_released("b").count() == 1
    store.release(["a", "b"])
    assert TableStore(spark, work_dir).read_released("a").count() == 2
    with pytest.raises(FileNotFoundError):
        store.read_released("c")


def test_reading_a_table_of_the_same_store_needs_no_look_into_its_files(spark, work_dir):
    store = TableStore(spark, work_dir)
    store.write(spark.range(3).withColumn("x", F.lit("a")), "t", hidden=("id",))
    spark.sparkContext.setJobGroup("only-reading", "")
    got = store.read("t")
    spark.sparkContext.setJobGroup("later", "")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("only-reading")
    assert got.dtypes == TableStore(spark, work_dir).read("t").dtypes == [("x", "string")]
