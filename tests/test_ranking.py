"""Global ranking and top-k, checked against brute-force sorting in Python."""

import random
from collections import Counter

from phonefeed.operators import cleaning
from phonefeed.operators.ranking import global_row_number, price_order, price_rank, top_3_per_brand, top_n

SCHEMA = "snapshot_date date, Brand string, Model string, Color string, Memory string, Storage string, Selling_Price int, Original_Price int"


def _rows(n=400, seed=7):
    import datetime as dt

    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        out.append(
            (
                dt.date(2026, 6, 1) + dt.timedelta(days=7 * rnd.randint(0, 3)),
                rnd.choice(["Zentro", "kaviq", None, "Orvix "]),
                rnd.choice(["A", "B", "C", None]),
                rnd.choice(["Red", "", None]),
                "4 GB",
                rnd.choice(["64 GB", "128 GB"]),
                rnd.choice([None, 100, 200, 300, rnd.randint(1, 1000)]),
                rnd.choice([None, 500]),
            )
        )
    hot = out[0]
    out += [hot] * 250  # a row repeated many times
    return out


def _key(row):
    # Selling_Price descending with NULLs last, then every other column ascending, NULLs last.
    def asc(v):
        return (v is None, v if v is not None else 0)

    price = row[6]
    return ((price is None, -(price or 0)),) + tuple(asc(v) if not isinstance(v, str) else (v is None, v or "") for i, v in enumerate(row) if i != 6)


def _brute(rows):
    return sorted(rows, key=_key)


def test_global_row_number_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter((tuple(r)[:-1], r["rank"]) for r in price_rank(df).collect())
    assert got == Counter((r, i + 1) for i, r in enumerate(_brute(rows)))


def test_ranks_are_one_to_n_under_any_partitioning(spark):
    rows = _rows(seed=3)
    base = spark.createDataFrame(rows, SCHEMA)
    results = []
    for parts in (1, 3, 11):
        ranked = global_row_number(base.repartition(parts), price_order(base.columns), partitions=parts + 1)
        results.append(Counter((tuple(r)[:-1], r["rank"]) for r in ranked.collect()))
    assert results[0] == results[1] == results[2]
    assert sorted(rank for _, rank in results[0]) == list(range(1, len(rows) + 1))


def test_chunked_copies_are_spread_and_exact(spark):
    rows = _rows(n=50, seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    ranked = global_row_number(df, price_order(df.columns), partitions=4, chunk_rows=7)
    got = Counter((tuple(r)[:-1], r["rank"]) for r in ranked.collect())
    assert got == Counter((r, i + 1) for i, r in enumerate(_brute(rows)))


def test_ranking_uses_more_partitions_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "PARTITION_ROWS", 10)
    rows = _rows(n=150, seed=13)
    ranked = price_rank(spark.createDataFrame(rows, SCHEMA))
    assert len(ranked.inputFiles()) > 20  # the repeated row is spread as well
    got = Counter((tuple(r)[:-1], r["rank"]) for r in ranked.collect())
    assert got == Counter((r, i + 1) for i, r in enumerate(_brute(rows)))


def test_top_n_is_prefix_of_ranking(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter((tuple(r)[:-1], r["rank"]) for r in top_n(df, 20).collect())
    assert got == Counter((r, i + 1) for i, r in enumerate(_brute(rows)[:20]))


def test_top_3_per_brand(spark):
    rows = _rows(seed=9)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        ((tuple(r)[:-1], r["brand_rank"]) for r in top_3_per_brand(df).collect()),
        key=lambda x: (str(x[0][1]), x[1]),
    )
    expected = []
    for brand in {r[1] for r in rows}:
        group = _brute([r for r in rows if r[1] == brand])[:3]
        expected += [(r, i + 1) for i, r in enumerate(group)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_window_group_limit_runs_before_the_shuffle(spark):
    df = spark.createDataFrame(_rows(n=20), SCHEMA)
    plan = top_3_per_brand(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
