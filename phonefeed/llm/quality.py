"""Document quality: plain text rules, then a likelihood ratio between two word models.

Texts that are very short or mostly repeat themselves fail at once. The others are scored
by hashed n-grams (single words and word pairs): the mean log-likelihood ratio per n-gram
between a multinomial of trusted texts and one of the whole raw corpus. Text whose n-grams
are common in the corpus but rare in trusted text scores below zero. One fixed threshold
decides every document, so the same text always gets the same verdict for a given model.

Everything is built from DataFrame functions. The model is one array with a weight per
hash bucket, which a scalar subquery hands to the scoring plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonefeed.llm.storage import Workspace

WHITE_SPACE = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

BUCKETS = 1 << 16
# Pseudo-counts that pull the ratio of rare buckets towards one.
PRIOR_COUNT = 100
# Mean log-likelihood ratio below which a text is rejected.
THRESHOLD = -0.05
# Trusted rows used to fit the target model; more are sampled down by a hash of their id.
MAX_TRUSTED = 50_000

FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def split_words(text: Column) -> Column:
    """Words of a text: runs of characters other than the six ASCII white-space ones."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def _windows(words: Column, n_words: Column) -> Column:
    """Hashes of all windows of three consecutive words, in text order."""
    length = F.greatest(n_words - (WINDOW_WORDS - 1), F.lit(0))
    columns = [F.slice(words, k + 1, length) for k in range(WINDOW_WORDS)]
    return F.transform(F.arrays_zip(*columns), lambda w: F.xxhash64(*[w[str(k)] for k in range(WINDOW_WORDS)]))


def with_figures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per document: ``row`` (all its columns), ``words`` and the figures of its text.

    Figures: words, code points in words, symbols, lines with a word that repeat an earlier
    line, and words inside three-word windows that occur twice or more. A NULL text counts
    as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    found = (
        docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
        .withColumn("words", split_words(F.col("text")))
        .withColumn("lines", lines)
        .select(
            "row",
            "words",
            F.size("words").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        )
        .withColumn("windows", _windows(F.col("words"), F.col("n_words")))
    )
    # Only texts with a repeated window need the sort that finds its places.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    found = found.withColumn("sorted", F.when(repeats, F.sort_array(placed)))
    twins = F.filter(
        "sorted",
        lambda w, i: (w["hash"] == F.get("sorted", i - 1)["hash"]) | (w["hash"] == F.get("sorted", i + 1)["hash"]),
    )
    covered = F.flatten(F.transform(twins, lambda w: F.array(*[w["at"] + k for k in range(WINDOW_WORDS)])))
    return found.select(
        "row",
        "words",
        F.col("n_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.when(F.col("sorted").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long").alias("n_repeat_words"),
    )


def _pairs(words: Column) -> Column:
    """Each word with the one after it (empty after the last)."""
    following = F.concat(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), F.array(F.lit("")))
    return F.arrays_zip(words.alias("word"), F.when(F.size(words) > 0, following).otherwise(F.array()).alias("next"))


def _bucket(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")


def fit_ratio(docs: DataFrame, trusted_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(bucket, weight)`` for every n-gram bucket that occurs in ``docs``.

    The raw model counts every document. The target model counts those whose id is in
    ``trusted_ids``, of which at most about ``MAX_TRUSTED`` are used, so they always fit a
    broadcast. Without trusted documents every weight is zero.
    """
    trusted_ids = trusted_ids.select(F.col(id_column).alias("id")).where("id IS NOT NULL").distinct()
    share = min(1.0, MAX_TRUSTED / max(1, trusted_ids.count()))
    trusted_ids = trusted_ids.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = (
        docs.select(F.col(id_column).alias("id"), split_words(F.col(text_column)).alias("words"))
        .join(F.broadcast(trusted_ids.withColumn("trusted", F.lit(1))), "id", "left")
        .select("trusted", F.inline(_pairs(F.col("words"))))
        .toDF("trusted", "word", "next")
        .select("trusted", F.explode(F.array(_bucket(F.col("word")), _bucket(F.col("word"), F.col("next")))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("raw"), F.count("trusted").alias("target"))
    )
    counts = Workspace(docs.sparkSession, "quality").store(counts, "ngram-counts")
    totals = counts.agg((F.sum("target") / F.sum("raw")).alias("share")).scalar()
    ratio = (F.col("target") + PRIOR_COUNT * F.col("share")) / (F.col("share") * (F.col("raw") + PRIOR_COUNT))
    return counts.withColumn("share", totals).select(
        "bucket", F.when(F.col("share") > 0, F.log(ratio)).otherwise(F.lit(0.0)).alias("weight")
    )


def _weight_array(weights: DataFrame) -> Column:
    """All weights as one array by bucket, zero where a bucket never occurred (a scalar subquery)."""
    buckets = weights.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    dense = buckets.join(weights, "bucket", "left").select("bucket", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    in_order = F.array_sort(F.collect_list(F.struct("bucket", "weight")))
    return dense.agg(F.transform(in_order, lambda x: x["weight"])).scalar()


def judge_quality(
    docs: DataFrame,
    weights: DataFrame,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``row`` (all columns of the document), its figures, ``ratio``, ``base_failed`` and ``kept``.

    Every row gets a verdict. A text fails the base rules with fewer than ``MIN_WORDS``
    words or more than half of its words in repeated windows, so empty and NULL texts are
    rejected. The others are kept when their mean ratio reaches ``threshold``.
    """
    judged = with_figures(docs, text_column).withColumn("model", _weight_array(weights))
    total = F.aggregate(
        _pairs(F.col("words")),
        F.lit(0.0),
        lambda acc, x: acc
        + F.get("model", _bucket(x["word"]))
        + F.get("model", _bucket(x["word"], x["next"])),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        judged.withColumn("ratio", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words"))).otherwise(F.lit(0.0)))
        .withColumn("base_failed", failed)
        .select("row", *FIGURES, "ratio", "base_failed", (~F.col("base_failed") & (F.col("ratio") >= threshold)).alias("kept"))
    )


def keep_good(docs: DataFrame, weights: DataFrame, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` that ``judge_quality`` keeps.

    The verdict is applied by exploding to one row or none. A filter would be pushed below
    the columns it is built from, and each of them computed again wherever it is used.
    """
    judged = judge_quality(docs, weights, text_column, threshold)
    return judged.select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")
