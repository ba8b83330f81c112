"""Stored jobs: reruns, partition rebuilds, current-state merges, quarantine; plan shapes."""

import os

from pyspark.sql import functions as F

from phonefeed import jobs
from phonefeed.operators import cleaning, enrich, history, summaries
from phonefeed.plans import refresh
from phonefeed.session import store_once
from phonefeed.sources import TableStore, tables


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_twice_leaves_the_same_tables(spark, odd_dir, work_dir):
    landing, specs = tables.listing_rows(spark, odd_dir), tables.brand_specs(spark, odd_dir)
    store = TableStore(spark, work_dir)
    first = _sorted(refresh.listing_refresh(landing, specs, store))
    snapshot = {t: _sorted(store.read(t)) for t in ("landing", "staging", "staging_quality", "enriched", "consume", "top_item")}
    second = _sorted(refresh.listing_refresh(landing, specs, store))
    assert first == second
    assert snapshot == {t: _sorted(store.read(t)) for t in snapshot}
    assert store.read("top_item").count() == 1


def test_partition_rebuild_touches_only_its_partition(spark, odd_dir, work_dir):
    landing = tables.listing_rows(spark, odd_dir)
    path = os.path.join(work_dir, "staging")
    refresh.write_staging_partitions(landing, path)
    before = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("snapshot_date=")}
    newest = landing.agg(F.max("snapshot_date")).first()[0]
    result = refresh.snapshot_partition_overwrite(spark, landing, path, newest)
    after = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("snapshot_date=")}
    changed = {d for d in before if before[d] != after[d]}
    assert changed == {f"snapshot_date={newest}"}
    first = _sorted(result)
    assert first == _sorted(cleaning.clean_listings(landing))
    again = refresh.snapshot_partition_overwrite(spark, landing, path, newest)
    assert _sorted(again) == first
    # A snapshot whose lines have all gone leaves no old rows behind.
    rest = landing.where(F.col("snapshot_date") != F.lit(newest))
    emptied = refresh.snapshot_partition_overwrite(spark, rest, path, newest)
    assert emptied.where(F.col("snapshot_date") == F.lit(newest)).count() == 0


def test_merging_snapshots_in_order_equals_one_pass(spark, odd_dir, work_dir):
    staging = cleaning.clean_listings(tables.listing_rows(spark, odd_dir))
    dates = [r[0] for r in staging.select("snapshot_date").distinct().collect()]
    store = TableStore(spark, work_dir)
    merged = refresh.upsert_snapshots(staging, store, dates)
    assert _sorted(merged) == _sorted(history.current_state(staging))
    newest = max(dates)
    assert _sorted(refresh.upsert_snapshots(staging, store, [newest])) == _sorted(merged)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_is_broadcast_and_no_python_runs(spark, small_dir):
    joined, published = _plan(jobs.enriched_rows(spark, small_dir)), _plan(jobs.consume_rows(spark, small_dir))
    assert "BroadcastHashJoin" in joined
    assert "listing_rows" not in published  # the mean and the rows above it read stored rows
    assert all("BatchEvalPython" not in plan and "ArrowEvalPython" not in plan for plan in (joined, published))


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = jobs.null_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Memory), IsNotNull(Storage)" in plan


def test_repeats_are_compared_only_after_the_shuffle(spark, small_dir):
    plan = _plan(jobs.staging_rows(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange") :]


def test_partitions_of_the_comparison_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "PARTITION_ROWS", 100, raising=False)
    distinct = cleaning.dedupe_rows(spark.range(5000).union(spark.range(5000)))
    assert distinct.rdd.getNumPartitions() == 100
    assert distinct.count() == 5000


def test_sorted_tables_get_more_partitions_as_they_grow(spark, small_dir, work_dir, monkeypatch):
    monkeypatch.setattr(cleaning, "PARTITION_ROWS", 2000)
    landing, store = tables.listing_rows(spark, small_dir), TableStore(spark, work_dir)
    staging = refresh.clean(landing, store)
    assert len(staging.inputFiles()) > 20
    prices = [r[0] for path in sorted(staging.inputFiles()) for r in spark.read.parquet(path).select("Selling_Price").collect()]
    assert prices == sorted(prices, key=lambda p: (p is None, -(p or 0)))


def test_passing_lines_are_sorted_in_more_partitions_as_they_grow(spark, small_dir, work_dir, monkeypatch):
    monkeypatch.setattr(cleaning, "PARTITION_ROWS", 2000)
    store = TableStore(spark, work_dir)
    refresh.quarantine(tables.listing_rows(spark, small_dir), store)
    assert len(store.read(refresh.STAGING).inputFiles()) > 20


def test_repeated_rows_are_counted_in_more_partitions_as_they_grow(spark, small_dir, monkeypatch):
    monkeypatch.setattr(cleaning, "PARTITION_ROWS", 2000)
    assert _plan(jobs.snapshot_quality_trend(spark, small_dir)).count("REPARTITION_BY_NUM") == 2


def test_rows_of_a_model_are_moved_once_for_all_dashboard_filters(spark, small_dir):
    plan = _plan(summaries.dashboard_cube(store_once(jobs.enriched_rows(spark, small_dir))))
    assert plan.count("Exchange") == 2  # by model, then the figures of each combination


def test_current_state_is_built_in_more_partitions_as_listings_grow(spark, small_dir, work_dir, monkeypatch):
    staging = store_once(jobs.staging_rows(spark, small_dir))
    monkeypatch.setattr(cleaning, "PARTITION_ROWS", 2000)
    newest = staging.agg(F.max("snapshot_date")).first()[0]
    seeded = refresh.seed_current_state(staging, TableStore(spark, work_dir), newest)
    assert len(seeded.inputFiles()) > 20


def test_listings_are_moved_once_to_their_offers(spark, small_dir):
    plan = _plan(jobs.offer_at_listing(spark, small_dir))
    assert "Window" not in plan and plan.count("listing_rows") == 1


def test_rows_stay_in_place_when_group_means_are_attached(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for rows too many to broadcast
    try:
        plan = _plan(jobs.premium_by_snapshot(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_exact_join_without_broadcast_still_matches(spark, odd_dir):
    from phonefeed.operators import joins

    staging = cleaning.clean_listings(tables.listing_rows(spark, odd_dir))
    specs = tables.brand_specs(spark, odd_dir)
    expected = _sorted(enrich.enrich_listings(staging, specs))
    spark.conf.set(joins.BROADCAST_ROW_LIMIT_SETTING, "1")
    try:
        joined = enrich.enrich_listings(staging, specs)
        assert _sorted(joined) == expected
    finally:
        spark.conf.unset(joins.BROADCAST_ROW_LIMIT_SETTING)


ALL_TABLE_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and name not in ("staging_rows", "enriched_rows", "consume_rows")
]


def test_no_plan_moves_a_whole_table_into_one_task(spark, data_root):
    tiny = os.path.join(data_root, "sf0.001")
    offenders = []
    for name in ALL_TABLE_JOBS:
        df = getattr(jobs, name)(spark, tiny)
        df.write.format("noop").mode("overwrite").save()
        lines = _plan(df).split("\n")
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                below = lines[i + 1] if i + 1 < len(lines) else ""
                if "HashAggregate" not in below and "ObjectHashAggregate" not in below:
                    offenders.append((name, line.strip(), below.strip()))
    assert not offenders, offenders


def test_sorted_staging_write_spreads_identical_rows(spark, work_dir):
    import datetime as dt

    # Made-up landed lines: 3,000 lines from different files that clean to one identical
    # staging row, plus 6,000 ordinary lines.
    hot = [
        (f"mobiles/snapshot_date=2026-06-01/part-{i:05d}.csv", dt.date(2026, 6, 1), dt.datetime(2026, 6, 1, 1, 0, i % 60),
         "Zentro", "Zentro Z5", "Red", "4 GB", "64 GB", "4.1", "9999", "10999")
        for i in range(3000)
    ]
    rest = [
        ("mobiles/snapshot_date=2026-06-01/part-x.csv", dt.date(2026, 6, 1), dt.datetime(2026, 6, 1, 1, 0, 0),
         f"B{i % 50}", f"M{i}", "Blue", "4 GB", "64 GB", "4.0", str(1000 + i), str(2000 + i))
        for i in range(6000)
    ]
    schema = ", ".join(f"{c} {t}" for c, t in zip(tables.LANDING_COLUMNS, ["string", "date", "timestamp"] + ["string"] * 8))
    landing = spark.createDataFrame(hot + rest, schema)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store = TableStore(spark, work_dir)
        refresh.clean(landing, store)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    path = store.current_path(refresh.STAGING)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    holding = [f for f in files if spark.read.parquet(os.path.join(path, f)).where(F.col("Model") == "Zentro Z5").count() > 0]
    assert len(holding) > 1
    assert store.read(refresh.STAGING).where(F.col("Model") == "Zentro Z5").count() == 3000
