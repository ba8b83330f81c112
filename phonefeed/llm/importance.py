"""Importance resampling: draw the documents that look most like a target corpus.

Every text becomes a bag of hashed word runs. The gain of a hash bucket is the logarithm of
how much more frequent it is in the target than in the documents, and a document's weight is
the mean gain of its features. Adding Gumbel noise to the weights and keeping the highest
scores draws documents without replacement, likelier ones first.

The cutoff score is not found by sorting all scores. A quantile sketch gives a narrow bracket
around it, exact counts outside the bracket confirm it or widen it, and only the rows inside
are sorted. Counts of buckets are bounded by ``BUCKETS``, so they fit every task.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonefeed.llm.storage import Workspace
from phonefeed.operators.ranking import global_row_number

BUCKETS = 10_000
# Words of lower-cased UTF-8 text: ASCII letters, digits and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
REMEMBERED_WORDS = 500_000
SCALE = 1000
NOISE_RANGE = 4294967296
# Accuracy of the quantile sketch: its rank error is at most one part in so many.
SKETCH_ACCURACY = 10_000


class Buckets(dict):
    """Hash bucket of every feature, remembered per worker; a full store is emptied."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % BUCKETS
        return bucket

    def of_text(self, text: bytes, longest_run: int) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the buckets of all its runs of 1 to ``longest_run`` words."""
        words = WORD.findall(text.lower())  # the lower() of bytes changes A-Z only
        runs = [list(map(self.__getitem__, words))]
        for n in range(2, longest_run + 1):
            runs.append([self[b" ".join(words[i : i + n])] for i in range(len(words) - n + 1)])
        return len(words), np.concatenate([np.array(run, dtype=np.int64) for run in runs])


def _text_bytes(text_column: str) -> Column:
    return F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")


def count_buckets(texts: DataFrame, text_column: str = "text", longest_run: int = 1) -> np.ndarray:
    """How often each bucket occurs in all texts (NULL: no words)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, totals = Buckets(), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals += np.bincount(buckets.of_text(text, longest_run)[1], minlength=BUCKETS)
        seen = np.nonzero(totals)[0]
        yield pd.DataFrame({"bucket": seen, "n": totals[seen]})

    partial = texts.select(_text_bytes(text_column)).mapInPandas(count, "bucket long, n long")
    counts = partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect()  # at most BUCKETS rows
    totals = np.zeros(BUCKETS, dtype=np.int64)
    for row in counts:
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of every bucket's share in the target to its share in the documents."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1.0) * all_documents / ((s + 1.0) * all_target) for s, t in zip(documents.tolist(), target.tolist())]
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def noise(id_column: str, seed: int) -> Column:
    """Gumbel noise of a document, fixed by its id and the seed (a NULL id counts as '')."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-float(SCALE)) * F.log(-F.log((drawn + 0.5) / NOISE_RANGE))).cast("long")


def weigh_documents(
    docs: DataFrame,
    gains: np.ndarray,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest_run: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """``(<id>, n_words, n_features, weight, score)`` of every document; a text without words weighs 0."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Buckets()
        for texts in batches:
            rows = []
            for text in texts:
                n_words, buckets = known.of_text(text, longest_run)
                rows.append((n_words, len(buckets), int(gains[buckets].sum()) // max(1, len(buckets))))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    found = docs.select(F.col(id_column), noise(id_column, seed).alias("noise"), weigh(_text_bytes(text_column)).alias("found"))
    return found.select(id_column, "found.*", (F.col("found.weight") + F.col("noise")).alias("score"))


def bracket_cutoff(scores: DataFrame, wanted: int, total: int) -> tuple[int, int, int]:
    """``(low, high, above)``: the ``wanted``-th highest of ``total`` scores lies from low to high.

    ``above`` is the exact number of scores above ``high``. The sketch only proposes the
    bracket; as long as the exact counts refute it, it is widened to twice its width.
    """
    share, slack = 1 - wanted / total, 2 / SKETCH_ACCURACY
    ends = F.array(F.lit(max(0.0, share - slack)), F.lit(min(1.0, share + slack)))
    low, high = scores.agg(F.percentile_approx("score", ends, SKETCH_ACCURACY)).first()[0]
    width = max(1, high - low)
    while True:
        counts = scores.agg(F.count_if(F.col("score") > high).alias("above"), F.count_if(F.col("score") >= low).alias("reached")).first()
        if counts["above"] < wanted <= counts["reached"]:
            return low, high, counts["above"]
        low, high = (low, high + width) if counts["above"] >= wanted else (low - width, high)
        width *= 2


def draw_highest(scored: DataFrame, percent: int = 10, min_words: int = 20, id_column: str = "doc_id") -> DataFrame:
    """``scored`` with ``rank`` (1, 2, 3...) of the drawn documents; others have a NULL rank.

    Of the N documents with at least ``min_words`` words, floor(percent * N / 100) are drawn:
    the highest scores, ties going to smaller ids and NULL ids last. Repeated rows count and
    are drawn one by one. ``scored`` is read several times, so it should be a stored table.
    """
    able = scored.where(F.col("n_words") >= min_words)
    total = able.count()
    wanted = percent * total // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    low, high, above = bracket_cutoff(able, wanted, total)
    order = [F.desc("score"), F.asc_nulls_last(id_column)]
    inside = able.where(F.col("score").between(low, high)).select("score", id_column)
    last = global_row_number(inside, order).where(F.col("rank") == wanted - above).first()
    reached = (F.col("score") == last["score"]) & (F.lit(last[id_column] is None) | (F.col(id_column) <= F.lit(last[id_column])))
    drawn = (F.col("n_words") >= min_words) & F.coalesce((F.col("score") > last["score"]) | reached, F.lit(False))
    # Copies of the last drawn row all pass the comparison, so the rank decides about them.
    ranked = global_row_number(scored.where(drawn), order + [F.col(c) for c in scored.columns if c not in ("score", id_column)])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest_run: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents by their likeness to the ``target`` texts.

    One row per document: its id, n_words, n_features, weight, score and ``rank`` among the
    drawn ones (NULL if not drawn). Both inputs have their texts in ``text_column``. NULL and
    empty texts have no features and are never drawn as long as ``min_words`` is above 0;
    texts of any length are read whole; empty tables give no rows. Other columns are not
    read, so their names cannot clash; join the result by id to get them.
    """
    work = Workspace(docs.sparkSession, "resample")
    gains = bucket_gains(count_buckets(docs, text_column, longest_run), count_buckets(target, text_column, longest_run))
    scored = work.store(weigh_documents(docs, gains, id_column, text_column, longest_run, seed), "scored")
    return draw_highest(scored, percent, min_words, id_column)
