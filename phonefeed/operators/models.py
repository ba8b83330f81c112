"""Learned models over the staging rows: price segments, a price predictor, a brand classifier.

Training and scoring are Spark aggregations and joins; only a handful of numbers (cluster
centres, quality metrics) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonefeed.operators.cleaning import STAGING_COLUMNS
from phonefeed.operators.joins import broadcast_if_small
from phonefeed.session import store_once

PRICE = "Selling_Price"


# ---------------------------------------------------------------- price segments (k-means)


def _assign(x: Column, centers: list[float]) -> Column:
    """Index of the nearest of the ascending ``centers``; a tie goes to the lower cluster."""
    cluster = F.lit(0)
    for lo, hi in zip(centers, centers[1:]):
        cluster = cluster + F.when(x > F.lit((lo + hi) / 2.0), 1).otherwise(0)
    return cluster


def price_kmeans(staging: DataFrame, k: int = 5, tol: float = 1e-9) -> DataFrame:
    """Five price levels by 1-D k-means (Lloyd) on log10 of positive prices.

    Rows are first reduced to (price, weight) pairs, stored once, and every iteration is
    one weighted aggregation with ``k`` result rows. Seeds are quantiles of the distinct
    prices, so a common price cannot claim several. A centre that loses all its points moves
    to the point farthest from any centre. Iteration stops only at a fixed point: assignments
    unchanged and centres equal to their cluster means. Output: cluster 0..k-1 in ascending
    centre order, center and size; no rows with fewer than ``k`` distinct prices.
    """
    points = store_once(
        staging.where(F.col(PRICE) > 0)
        .groupBy(PRICE)
        .agg(F.count(F.lit(1)).alias("w"))
        .select(F.log10(F.col(PRICE).cast("double")).alias("x"), "w")
    )
    probs = [(i + 0.5) / k for i in range(k)]
    start = points.agg(F.percentile("x", F.array(*[F.lit(p) for p in probs])).alias("q"), F.count("x").alias("n")).first()
    if start["n"] < k:
        return points.where(F.lit(False)).select(
            F.lit(0).alias("cluster"), F.col("x").alias("center"), F.col("w").alias("size")
        )
    centers = sorted(start["q"])
    sizes = None
    while True:
        stats = (
            points.groupBy(_assign(F.col("x"), centers).alias("c"))
            .agg((F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("m"), F.sum("w").alias("n"))
            .collect()
        )
        by_cluster = {r["c"]: (r["m"], r["n"]) for r in stats}
        new_sizes = [by_cluster.get(i, (None, 0))[1] for i in range(k)]
        if 0 in new_sizes:
            occupied = [by_cluster[i][0] for i in sorted(by_cluster)]
            distance = F.array_min(F.array(*[F.abs(F.col("x") - F.lit(c)) for c in occupied]))
            farthest = points.agg(F.max_by("x", distance)).first()[0]
            spare = [centers[i] for i in range(k) if new_sizes[i] == 0][1:]
            centers = sorted([*occupied, farthest, *spare])
            sizes = None
            continue
        new_centers = [by_cluster[i][0] for i in range(k)]
        moved = max(abs(a - b) for a, b in zip(centers, new_centers))
        centers = sorted(new_centers)
        if sizes == new_sizes and moved <= tol:
            break
        sizes = new_sizes
    return points.groupBy(_assign(F.col("x"), centers).alias("cluster")).agg(
        (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("center"),
        F.sum("w").cast("long").alias("size"),
    ).select(F.col("cluster").cast("int"), "center", "size")


# ---------------------------------------------------------------- price prediction

PRICE_KEY = ["Brand", "Model", "Memory", "Storage"]


def _median(c: str) -> Column:
    return F.percentile(F.col(c).cast("double"), 0.5)


def _median_ratio() -> Column:
    """Approximate median of selling to list price, in bounded memory however many ratios there are."""
    listed = F.when(F.col("Original_Price") > 0, F.col("Original_Price").cast("double"))
    return F.percentile_approx(F.col(PRICE).cast("double") / listed, 0.5, 10_000)


def fit_price_model(train: DataFrame) -> dict[str, DataFrame]:
    """Fit the price model: a per-brand discount ratio and per-key and per-brand medians.

    A listing with a list price is predicted as list price times its brand's median
    selling/list ratio (the global ratio for unseen brands). Without a list price, the
    median training price of the same (Brand, Model, Memory, Storage) is used, then the
    brand median, then the overall median.
    """
    with_list = train.where(F.col("Original_Price") > 0)
    return {
        "brand_ratio": with_list.groupBy("Brand").agg(_median_ratio().alias("_brand_ratio")),
        "global": train.agg(_median(PRICE).alias("_global_median"), _median_ratio().alias("_global_ratio")),
        "key_median": train.groupBy(*PRICE_KEY).agg(_median(PRICE).alias("_key_median")),
        "brand_median": train.groupBy("Brand").agg(_median(PRICE).alias("_brand_median")),
    }


def predict_price(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Rows with predicted_price (double, at least 0)."""
    scored = _left_stats(rows, model["brand_ratio"], ["Brand"])
    scored = _left_stats(scored, model["key_median"], PRICE_KEY)
    scored = _left_stats(scored, model["brand_median"], ["Brand"])
    glob = model["global"].first()
    ratio = F.coalesce(F.col("_brand_ratio"), F.lit(glob["_global_ratio"]))
    fallback = F.coalesce(F.col("_key_median"), F.col("_brand_median"), F.lit(glob["_global_median"]))
    prediction = F.when(
        (F.col("Original_Price") > 0) & ratio.isNotNull(), F.col("Original_Price").cast("double") * ratio
    ).otherwise(fallback)
    return scored.withColumn("predicted_price", F.greatest(F.coalesce(prediction, F.lit(0.0)), F.lit(0.0))).drop(
        "_brand_ratio", "_key_median", "_brand_median"
    )


def _left_stats(rows: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    renamed = stats.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *[c for c in stats.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & rows[k].eqNullSafe(renamed[f"_s_{k}"])
    return rows.join(renamed, cond, "left").drop(*[f"_s_{k}" for k in keys])


def brand_median_baseline(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Baseline: each row's brand median training price (overall median for unseen brands)."""
    brand = train.groupBy("Brand").agg(_median(PRICE).alias("_brand_median"))
    overall = train.agg(_median(PRICE).alias("m")).first()["m"]
    out = _left_stats(rows, brand, ["Brand"])
    return out.withColumn("baseline_price", F.coalesce(F.col("_brand_median"), F.lit(overall))).drop("_brand_median")


def price_model(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train on snapshots before the newest, score the newest.

    Returns (test rows with predicted_price, one-row metrics: test_mae, baseline_mae,
    test_rows).
    """
    priced = store_once(staging.where(F.col(PRICE).isNotNull()))
    newest = priced.agg(F.max("snapshot_date")).first()[0]
    train = priced.where(F.col("snapshot_date") < F.lit(newest))
    test = priced.where(F.col("snapshot_date") == F.lit(newest))
    predicted = predict_price(fit_price_model(train), test)
    scored = store_once(brand_median_baseline(train, predicted))
    metrics = scored.agg(
        F.avg(F.abs(F.col(PRICE) - F.col("predicted_price"))).alias("test_mae"),
        F.avg(F.abs(F.col(PRICE) - F.col("baseline_price"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("test_rows"),
    )
    return scored.select(*STAGING_COLUMNS, "predicted_price"), metrics


# ---------------------------------------------------------------- brand from model text


# Votes that a word needs before its share of one brand counts in full.
WORD_PRIOR = 5


def _model_words(c: Column) -> Column:
    """Distinct lower-case words of a model text."""
    return F.array_distinct(F.split(F.lower(F.btrim(c)), r"\s+"))


def holdout_flag(df: DataFrame, share: float = 0.1, seed: int = 17) -> Column:
    """A fixed pseudo-random ``share`` of rows, from a seeded hash of the row's values."""
    bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]).bitwiseAND(F.lit((1 << 53) - 1))
    unit = bits.cast("double") / float(1 << 53)
    return unit < F.lit(share)


def fit_brand_model(labelled: DataFrame) -> DataFrame:
    """``(word, brand, weight)``: the most frequent brand of every word in Model.

    The weight is the brand's share of the word's rows, lower for rare words. The row with
    word NULL holds the most frequent brand of all and serves texts without a known word.
    """
    per_text = labelled.groupBy("Model", "Brand").agg(F.count(F.lit(1)).alias("n"))
    words = F.concat(_model_words(F.col("Model")), F.array(F.lit(None).cast("string")))
    counts = per_text.select(F.explode(words).alias("word"), "Brand", "n").groupBy("word", "Brand").agg(F.sum("n").alias("n"))
    # Equal counts go to the greater brand text.
    best = counts.groupBy("word").agg(F.max(F.struct("n", "Brand")).alias("best"), F.sum("n").alias("total"))
    weight = F.when(F.col("word").isNull(), 0.0).otherwise(F.col("best.n") / (F.col("total") + WORD_PRIOR))
    return store_once(best.select("word", F.col("best.Brand").alias("brand"), weight.alias("weight")), "brand-model")


def predict_brand(model: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with predicted_brand: the brand of the word in Model that decides most clearly."""
    texts = rows.select("Model").distinct()
    words = texts.select(F.col("Model").alias("_text"), F.explode(_model_words(F.col("Model"))).alias("word"))
    guesses = words.join(model, "word").groupBy("_text").agg(F.max_by("brand", F.struct("weight", "brand")).alias("_guess"))
    fallback = model.where("word IS NULL").select("brand").scalar()
    found = rows.join(guesses, F.col("Model") == F.col("_text"), "left")
    return found.withColumn("predicted_brand", F.coalesce("_guess", fallback)).drop("_text", "_guess")


def brand_from_model(staging: DataFrame, specs: DataFrame, share: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """Infer lookup brands from model text for rows whose Brand is NULL.

    Labelled rows are those whose Brand is exactly a lookup brand; a fixed ``share`` of
    them is held out. Returns (rows with NULL Brand plus predicted_brand, one-row metrics:
    holdout_accuracy, holdout_rows).
    """
    rows = store_once(staging.where(F.col("Model").isNotNull()))
    key = "Brand1" if "Brand1" in specs.columns else "Brand"
    brands = broadcast_if_small(specs.select(F.col(key).alias("Brand")).distinct())
    labelled = rows.join(brands, "Brand", "left_semi")
    held = holdout_flag(labelled, share)
    train, holdout = labelled.where(~held), labelled.where(held)
    model = fit_brand_model(train)
    checked = predict_brand(model, holdout)
    metrics = checked.agg(
        F.avg((F.col("predicted_brand") == F.col("Brand")).cast("double")).alias("holdout_accuracy"),
        F.count(F.lit(1)).alias("holdout_rows"),
    )
    unlabelled = rows.where(F.col("Brand").isNull())
    return predict_brand(model, unlabelled).select(*STAGING_COLUMNS, "predicted_brand"), metrics

