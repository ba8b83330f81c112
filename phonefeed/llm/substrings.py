"""Removal of long passages that an earlier document already holds.

Repeats are found by seed and extend:

1. Every window of ``min_words`` words picks its seed, the shorter word sequence inside it with
   the smallest hash. Equal windows pick equal seeds, so only places that share a seed can
   match. Neighbouring windows mostly pick the same place, which leaves about one seed for
   twenty words.
2. A seed is extended both ways as far as the windows that picked it reach. Where that whole
   stretch also stands in an earlier document, all its windows are repeats.
3. Where only some stretches of a seed differ, one document of each is extended window by
   window, which finds exactly how far the match goes.
4. Overlapping repeats of a document are joined to maximal ones, and their words removed.

A group of equal stretches is reduced to its smallest document id before anything is compared,
so a passage that thousands of documents share costs one row per document, never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from phonefeed.llm.storage import Workspace

MIN_WORDS = 50
SEED_WORDS = 12
REMEMBERED_WORDS = 1_000_000
# Odd bases of the two rolling hashes, one for seeds and one for what surrounds them.
SEED_BASE, SPAN_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
WORD_RANGE = 1 << 64


class WordHashes(dict):
    """64-bit hash of every word, remembered per worker; a full store is emptied."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


class Roller:
    """Hashes of any stretches of a word sequence from one pass of running sums (modulo 2**64)."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, WORD_RANGE)
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 2 * len(self.powers))
            steps = np.full(size, self.base, dtype=np.uint64), np.full(size, self.inverse, dtype=np.uint64)
            for step in steps:
                step[0] = 1
            self.powers, self.inverses = np.cumprod(steps[0]), np.cumprod(steps[1])

    def sums(self, hashes: np.ndarray) -> np.ndarray:
        self._grow(len(hashes) + 1)
        return np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * self.powers[: len(hashes)])])

    def stretches(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words from each start up to its end, the same wherever they stand."""
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def pick_seeds(hashes: np.ndarray, seeds: Roller, spans: Roller, min_words: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """Seeds of a word sequence of ``min_words`` or more: seed, span, first and last window.

    ``span`` identifies all words that the windows from first to last cover, and where in
    them the seed lies.
    """
    starts = np.arange(len(hashes) - seed_words + 1)
    found = seeds.stretches(seeds.sums(hashes), starts, starts + seed_words)
    windows = np.arange(len(hashes) - min_words + 1)
    places = windows + sliding_window_view(found, min_words - seed_words + 1).argmin(axis=1)
    breaks = np.flatnonzero(np.diff(places)) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(windows)]]) - 1
    at = places[first]
    covered = spans.stretches(spans.sums(hashes), first, last + min_words)
    shape = ((at - first) * min_words + last - first).astype(np.uint64)
    return found[at], mix(covered + shape * np.uint64(SEED_BASE)), first, last


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Id, text as UTF-8 bytes, and a hash that tells texts under one id apart."""
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    return docs.select(F.col(id_column).alias("doc"), F.xxhash64(text).alias("copy"), text.alias("text"))


def _repeat(column: pa.Array, counts: list[int]) -> pa.Array:
    return column.take(pa.array(np.repeat(np.arange(len(counts)), counts)))


def _signed(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate(arrays).astype(np.uint64).view(np.int64))


def find_seeds(texts: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """``(doc, copy, seed, span, first, last)`` for every seed of every text."""
    types = "copy long, seed long, span long, first long, last long"
    schema = StructType([texts.schema["doc"], *texts.sparkSession.createDataFrame([], types).schema.fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seeds, spans = WordHashes(), Roller(SEED_BASE), Roller(SPAN_BASE)
        for batch in batches:
            counts, parts = [], []
            for text in batch.column("text"):
                words = text.as_py().split()  # splits bytes at ASCII white space only
                if len(words) < min_words:
                    counts.append(0)
                    continue
                parts.append(pick_seeds(known.of(words), seeds, spans, min_words, seed_words))
                counts.append(len(parts[-1][0]))
            if parts:
                columns = [_repeat(batch.column(c), counts) for c in ("doc", "copy")] + [_signed(c) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return texts.where(F.col("doc").isNotNull()).mapInArrow(find, schema)


def hash_windows(texts: DataFrame, min_words: int) -> DataFrame:
    """``(doc, copy, seed, span, first, last)`` for each single window of the ``open`` stretches of a text."""
    types = "copy long, seed long, span long, first long, last long"
    schema = StructType([texts.schema["doc"], *texts.sparkSession.createDataFrame([], types).schema.fields])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, spans = WordHashes(), Roller(SPAN_BASE)
        for batch in batches:
            for row in range(batch.num_rows):
                sums = spans.sums(known.of(batch.column("text")[row].as_py().split()))
                stretches = batch.column("open")[row].values
                first, last, seed = [stretches.field(c).to_numpy() for c in ("first", "last", "seed")]
                sizes = last - first + 1
                places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                found = spans.stretches(sums, places, places + min_words).view(np.int64)
                ids = [_repeat(batch.column(c).slice(row, 1), [len(places)]) for c in ("doc", "copy")]
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, (np.repeat(seed, sizes), found, places, places))], names=schema.names)

    return texts.mapInArrow(windows, schema)


def earliest(places: DataFrame) -> DataFrame:
    """Smallest and greatest document of each distinct stretch."""
    return places.groupBy("seed", "span").agg(F.min("doc").alias("owner"), F.max("doc").alias("latest"))


def find_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """``(doc, copy, first, last)``: windows first to last of a text also stand in a smaller document.

    A window is ``min_words`` consecutive words and named by the place of its first word.
    """
    work, texts = Workspace(docs.sparkSession, "repeats"), _texts(docs, id_column, text_column)
    key = ["seed", "span"]
    seeds = work.store(find_seeds(texts, min_words, seed_words), "seeds")
    owners = work.store(earliest(seeds), "owners")
    shared = owners.groupBy("seed").agg(F.min("owner").alias("a"), F.max("owner").alias("b")).where("a < b").select("seed", F.lit(True).alias("differs"))
    owners = owners.join(shared.hint("merge"), "seed", "left").where("differs OR owner < latest")
    owners = work.store(owners.select(*key, "owner", F.col("differs").isNotNull().alias("differs")), "shared")
    judged = work.store(seeds.join(owners.hint("merge"), key).where("doc > owner OR differs"), "judged")
    whole = judged.where("doc > owner").select("doc", "copy", "first", "last")
    rest = judged.where("doc = owner").groupBy("doc", "copy").agg(F.collect_list(F.struct("first", "last", "seed")).alias("open"))
    # Repeated rows hold the same windows, so one text per id and hash is enough.
    windows = work.store(hash_windows(texts.join(rest.hint("merge"), ["doc", "copy"]), min_words), "windows")
    first = work.store(earliest(windows).where("owner < latest"), "window-owners")
    single = windows.join(first.hint("merge"), key).where("doc > owner").select("doc", "copy", "first", "last")
    return whole.unionByName(single)


def _kept(min_words: int) -> Column:
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def keep(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, repeats):
            words = text.split()
            if found is None or not len(found):
                rows.append((len(words), 0, b" ".join(words).decode()))
                continue
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            places = np.array(found, dtype=np.int64).reshape(-1, 2)
            np.add.at(edges, places[:, 0], 1)
            np.subtract.at(edges, places[:, 1] + min_words, 1)
            stays = np.cumsum(edges[:-1]) == 0  # outside every maximal repeat
            rows.append((len(words), int(len(words) - stays.sum()), b" ".join(compress(words, stays)).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return keep("text", "repeats")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """``(<id>, n_words, n_removed, kept)`` of every row, without words that repeat an earlier document.

    A word goes if a window of ``min_words`` words around it also stands in a document with a
    smaller id; ``kept`` is the rest, joined by single spaces. The document with the smallest
    id keeps the passage. Windows are judged on the texts as given. Words are separated by
    ASCII white space and compared exactly.

    NULL texts count as empty. Rows with a NULL id stay whole and remove nothing. Rows that
    share an id never shorten each other, and repeated rows all get the same result. Texts are
    read whole at any length, no rows give no rows, and other columns are not read, so their
    names cannot clash.
    """
    repeats = find_repeats(docs, id_column, text_column, min_words, seed_words)
    repeats = repeats.groupBy("doc", "copy").agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("repeats"))
    texts = _texts(docs, id_column, text_column).join(repeats.hint("merge"), ["doc", "copy"], "left")
    return texts.select(F.col("doc").alias(id_column), _kept(min_words).alias("found")).select(id_column, "found.*")
