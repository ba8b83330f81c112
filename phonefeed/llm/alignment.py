"""Alignment of two tokenizers: which token ids of one stand for which ids of the other.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, the text falls
into groups that can be translated on their own; inside a group every two tokens whose bytes
overlap are linked. How often an id pair is linked in the whole corpus shows the counterpart
of each id, for instance to carry embeddings over to a new vocabulary.

The common ends are found by a galloping intersection: every end of the shorter list is looked
for in the longer one with doubling steps from the last hit, then by binary search. The hit
positions of neighbouring ends bound the tokens that overlap.

Corpus-wide counts are looked up per block of texts: a block lists its distinct pairs once,
which keeps shuffles far below one row per link.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from phonefeed.llm.storage import Workspace
from phonefeed.llm.tokens import SETTLED_CLASSES, SPLIT_PATTERN, byte_letters, tokenizer_path

PIECE_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# From here on, Unicode versions may differ in what is a letter (Latin, Greek and Cyrillic are settled).
UNSETTLED = re.compile(f"[{SETTLED_CLASSES}-\U0010ffff]")
# Texts of about so many characters share one list of distinct pairs.
BLOCK_CHARS = 8_000_000
ID_BITS = 32


def gallop(short: list[int], long: list[int]) -> list[int]:
    """For every end in ``short``, the index of the first end in ``long`` that reaches it.

    Both lists ascend and end alike.
    """
    found, at, size = [], 0, len(long)
    for end in short:
        if long[at] < end:
            at += 1
            if long[at] < end:
                step = 1
                while at + step < size and long[at + step] < end:
                    at += step
                    step *= 2
                at = bisect_left(long, end, at + 1, min(size, at + step + 1))
        found.append(at)
    return found


def match_tokens(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, ...]:
    """Match two token sequences over the same bytes, given by their ends, the shorter one first.

    Returns whether a token of each side ends a group, and for every token of the shorter side
    the first and last token of the longer one that overlap it.
    """
    last = np.array(gallop(short.tolist(), long.tolist()), dtype=np.int64)
    common = long[last] == short
    first = np.concatenate([[0], (last + common)[:-1]])
    ends = np.zeros(len(long), dtype=bool)
    ends[last[common]] = True
    return common, ends, first, last


def byte_level_encoding(tokenizer: Tokenizer) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
    """The fast encoder for a byte-level tokenizer whose ids ascend in merge order, and its tokens' bytes."""
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    merged = [vocabulary["".join(pair)] for pair in json.loads(tokenizer.to_str())["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids do not follow its merges")
    tokens = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
    encoding = tiktoken.Encoding("merges", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
    return encoding, {i: token for token, i in tokens.items()}


class Aligned(NamedTuple):
    """One aligned text: token counts, groups written as ``a1,a2|b1;a3|b2,b3``, and linked id pairs."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    pairs: np.ndarray = np.zeros(0, dtype=np.int64)


class Aligner:
    """Aligns texts between a byte-level tokenizer and a piece model."""

    def __init__(self, path_a: str, path_b: str):
        self.exact = Tokenizer.from_file(path_a)
        self.exact.encode_special_tokens = True  # their strings are ordinary text here
        self.fast, self.a_bytes = byte_level_encoding(self.exact)
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.b_bytes = dict(enumerate(map(self._piece_bytes, range(self.b.vocab_size()))))
        size = max(*self.a_bytes, *self.b_bytes) + 1
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(size)]
        self.marks = np.arange(3) * size

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def align(self, text: str) -> Aligned:
        """Align a text with a space before it, which the piece model adds by itself.

        Without tokens if the text is empty or a tokenizer does not give back its bytes.
        """
        spaced = " " + text
        # Unicode versions may class other letters differently, so the tokenizer splits those itself.
        odd = UNSETTLED.search(text)
        a = self.exact.encode(spaced, add_special_tokens=False).ids if odd else self.fast.encode_ordinary(spaced)
        b = self.b.encode(text)
        a_tokens, b_tokens = list(map(self.a_bytes.__getitem__, a)), list(map(self.b_bytes.__getitem__, b))
        if not b or not b"".join(a_tokens) == b"".join(b_tokens) == spaced.encode():
            return Aligned()
        a_ends, b_ends = [np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens))) for tokens in (a_tokens, b_tokens)]
        a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        if len(a) <= len(b):
            ends_a, ends_b, first, last = match_tokens(a_ends, b_ends)
        else:
            ends_b, ends_a, first, last = match_tokens(b_ends, a_ends)
        sizes = last - first + 1
        one = np.repeat(np.arange(len(sizes)), sizes)
        other = np.arange(len(one)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        pairs = a[one] << ID_BITS | b[other] if len(a) <= len(b) else a[other] << ID_BITS | b[one]
        return Aligned(len(a), len(b), int(ends_a.sum()), self.write(a, b, ends_a, ends_b), pairs)

    def write(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
        """All groups in order: each token takes its place behind the tokens of earlier groups."""
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        until_a, until_b = np.flatnonzero(ends_a) + 1, np.concatenate([[0], np.flatnonzero(ends_b) + 1])
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + until_b[group_a]] = a + self.marks[np.where(ends_a, 1, 0)]
        order[np.arange(len(b)) + until_a[group_b]] = b + self.marks[np.where(ends_b, 2, 0)]
        return "".join(map(self.written.__getitem__, order.tolist()))[:-1]


@functools.cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """The worker's aligner for two tokenizer files."""
    return Aligner(path_a, path_b)


def piece_model_path(path: str | None = None) -> str:
    """``path``, or the piece model in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


ALIGNED_TYPES = "block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, pairs array<bigint>, counts array<bigint>"
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``BLOCK_CHARS`` characters each; a longer text is a block of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def align_texts(docs: DataFrame, path_a: str, path_b: str, id_column: str, text_column: str) -> DataFrame:
    """One row per document; the first row of each block also lists the block's distinct pairs.

    ``links`` holds the document's links as 32-bit positions in that list.
    """
    schema = StructType([StructField("doc", docs.schema[id_column].dataType)] + docs.sparkSession.createDataFrame([], ALIGNED_TYPES).schema.fields)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in _blocks(texts):
                figures, links = [], []
                for text in texts[start:stop]:
                    n_a, n_b, n_groups, groups, pairs = known.align(text)
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    figures.append((n_a, n_b, n_groups, len(pairs), digest))
                    links.append(pairs)
                positions, pairs = pd.factorize(np.concatenate(links))
                counts = np.bincount(positions, minlength=len(pairs))
                ends = np.cumsum([len(x) for x in links])[:-1]
                others = [None] * (stop - start - 1)
                columns = [batch.column(0).slice(start, stop - start), [block] * (stop - start), *zip(*figures)]
                columns += [[x.astype("<i4").tobytes() for x in np.split(positions, ends)], [pairs, *others], [counts, *others]]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, type=t) for c, t in zip(columns, types(batch.schema.field(0).type))],
                    names=schema.names,
                )
                block += 1

    def types(id_type: pa.DataType) -> list[pa.DataType]:
        return [id_type, *[pa.int64()] * 5, pa.string(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    return docs.select(F.col(id_column).alias("doc"), F.coalesce(text_column, F.lit("")).alias("text")).mapInArrow(align, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)``: links of every id pair in the corpus, and whether no other pair of its second id has more."""
    listed = aligned.where(F.col("pairs").isNotNull()).select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
    totals = listed.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("n"))
    totals = Workspace(aligned.sparkSession, "pair-counts").store(totals, "totals")
    second = F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    most = totals.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return totals.join(most, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer: str | None = None,
    piece_model: str | None = None,
) -> DataFrame:
    """Alignment figures of every document between a byte-level tokenizer and a piece model.

    Columns: the id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is the
    most frequent of its piece-model id, ties included), count_sum (the links' corpus-wide
    pair counts, summed) and groups_sha256 (hash of the written groups). NULL and empty texts,
    and texts that a tokenizer does not give back byte by byte, have zeros and ''. Repeated
    rows, also with NULL ids, are kept and counted one by one; texts are read whole; no rows
    give no rows. Other columns are not read, so their names cannot clash.
    """
    work = Workspace(docs.sparkSession, "alignment")
    aligned = work.store(align_texts(docs, tokenizer_path(tokenizer), piece_model_path(piece_model), id_column, text_column), "aligned")
    listed = aligned.where(F.col("pairs").isNotNull()).select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("position", "pair"))
    known = listed.join(count_pairs(aligned), "pair").select("of_block", "position", "n", "best")
    texts = aligned.drop("pairs", "counts")
    schema = StructType([texts.schema["doc"], *[StructField(c, texts.schema["n_a"].dataType) for c in FIGURES], texts.schema["groups_sha256"]])

    def total(texts: pa.Table, counts: pa.Table) -> pa.Table:
        order = counts.column("position").to_numpy()
        n, best = np.zeros(len(order), dtype=np.int64), np.zeros(len(order), dtype=np.int64)
        n[order] = counts.column("n").to_numpy()
        best[order] = counts.column("best").to_numpy()
        links = [np.frombuffer(x.as_py(), dtype="<i4") for x in texts.column("links")]
        sums = {"n_best": [int(best[x].sum()) for x in links], "count_sum": [int(n[x].sum()) for x in links]}
        return pa.table([texts.column(c) if c in texts.column_names else pa.array(sums[c], pa.int64()) for c in schema.names], names=schema.names)

    found = texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(total, schema)
    return found.withColumnRenamed("doc", id_column)
