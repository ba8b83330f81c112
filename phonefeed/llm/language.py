"""Language identification by unigram piece models, summed over all segmentations.

A word can be cut into pieces of a fixed public vocabulary in many ways. Each language has
its own probability for every piece; the probability of a word is the sum over all its
segmentations, found with the forward algorithm, and that of a text is the product over
its words. The language with the largest probability wins.

The piece probabilities are fitted by expectation maximisation on word counts of labelled
texts. Spark counts the words, tasks compute the expected piece counts, and only the model
itself (vocabulary size times number of languages) reaches the driver.
"""

from __future__ import annotations

import functools
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonefeed.llm.storage import Workspace

VOCABULARY_FILE = "piece_bpe_32k.model"
UNKNOWN = "und"
WORD_START = "▁"
# Labelled texts per language used to fit the model; more are sampled down by a hash.
MAX_TEXTS_PER_LANGUAGE = 1000
PASSES = 2
# Added to every expected piece count, so that no piece is impossible in a language.
PIECE_PRIOR = 0.1
# Probability of a character that no piece of the vocabulary covers.
UNSEEN_CHARACTER = 1e-7
# Longer runs of letters are scored in parts of this length.
MAX_WORD = 64
WORDS_AT_ONCE = 2000
TEXTS_AT_ONCE = 500
# Words whose scores a Python worker remembers; the store is emptied when it is full.
REMEMBERED_WORDS = 400_000
# Texts with a smaller score are rejected by ``keep_identified``.
MIN_SCORE = 0.5

LETTER = r"\p{L}"
WORD = re.compile(r"[^\W\d_]+")


def vocabulary(path: str | None = None) -> list[str]:
    """Pieces of a sentencepiece vocabulary; by default the one in the folder TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    special = (model.is_control, model.is_unknown, model.is_byte)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(test(i) for test in special)]


@functools.cache
def _spans(length: int, longest: int) -> list[tuple[int, int]]:
    """All (start, end) of pieces in a word of ``length``, by end."""
    return [(i, j) for j in range(1, length + 1) for i in range(max(0, j - longest), j)]


def word_parts(word: str) -> list[str]:
    """A word behind its start mark, or a longer run of letters cut in parts, as they are scored."""
    if len(word) < MAX_WORD:
        return [WORD_START + word]
    return [word[start : start + MAX_WORD] for start in range(0, len(word), MAX_WORD)]


class PieceModel:
    """Piece probabilities per language and the forward algorithm over them.

    Words of one length are scored together: their pieces are looked up in the vocabulary
    and the sums over segmentations run on whole arrays.
    """

    def __init__(self, languages: list[str], pieces: list[str], probabilities: np.ndarray):
        self.languages = languages
        self.pieces = pieces
        # Row 0 stands for "not a piece", row 1 for a character outside the vocabulary.
        fixed = np.repeat([[0.0], [UNSEEN_CHARACTER]], len(languages), axis=1)
        self.table = np.concatenate([fixed, probabilities])
        self.rows = {p: i + 2 for i, p in enumerate(pieces)}
        self.longest = max(map(len, pieces), default=1)
        self.places: dict[str, int] = {}
        self.scores = np.empty((0, len(languages)))

    def __getstate__(self):
        return self.languages, self.pieces, self.table[2:]

    def __setstate__(self, state):
        self.__init__(*state)

    def lattice(self, words: list[str]) -> np.ndarray:
        """Table rows of all pieces of equally long ``words``, one column per span."""
        find, spans = self.rows.get, _spans(len(words[0]), self.longest)
        return np.array([[find(w[i:j], 0 if j - i > 1 else 1) for i, j in spans] for w in words], dtype=np.int32)

    def forward(self, chances: np.ndarray, length: int) -> np.ndarray:
        """Summed probability of the first n characters, for every n; axes: n, word, language."""
        sums = np.zeros((length + 1, chances.shape[0], chances.shape[2]))
        sums[0] = 1.0
        for k, (i, j) in enumerate(_spans(length, self.longest)):
            sums[j] += sums[i] * chances[:, k]
        return sums

    def _remember(self, words: set[str]) -> None:
        """Add the log-probabilities of ``words`` to the remembered ones."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(min(len(word), MAX_WORD), []).append(word)
        for length, group in sorted(by_length.items()):
            for start in range(0, len(group), WORDS_AT_ONCE):
                part = group[start : start + WORDS_AT_ONCE]
                if length < MAX_WORD:
                    marked = [WORD_START + w for w in part]
                    found = np.log(np.maximum(self.forward(self.table[self.lattice(marked)], length + 1)[-1], 1e-300))
                else:
                    found = np.array([self._long_word(w) for w in part])
                self.places.update(zip(part, range(len(self.scores), len(self.scores) + len(part))))
                self.scores = np.concatenate([self.scores, found])

    def _long_word(self, word: str) -> np.ndarray:
        total = np.zeros(len(self.languages))
        for part in word_parts(word):
            total += np.log(np.maximum(self.forward(self.table[self.lattice([part])], len(part))[-1, 0], 1e-300))
        return total

    def text_scores(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Log-probability of each text in every language (zeros without letters)."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            yield from self._some_scores(texts[start : start + TEXTS_AT_ONCE])

    def _some_scores(self, texts: list[str]) -> list[np.ndarray]:
        split = [WORD.findall(t.lower()) for t in texts]
        if len(self.places) > REMEMBERED_WORDS:
            self.places, self.scores = {}, self.scores[:0]
        self._remember({w for words in split for w in words if w not in self.places})
        place = self.places.__getitem__
        return [self.scores[list(map(place, words))].sum(axis=0) if words else np.zeros(len(self.languages)) for words in split]

    def expected_counts(self, words: list[str], languages: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Expected piece counts of equally long words, each seen ``n`` times in its language."""
        length, rows = len(words[0]), self.lattice(words)
        chances = self.table[rows, languages[:, None]][:, :, None]
        ahead = self.forward(chances, length)[:, :, 0]
        behind = np.zeros_like(ahead)
        behind[length] = 1.0
        spans = _spans(length, self.longest)
        for k in sorted(range(len(spans)), key=lambda k: -spans[k][0]):
            i, j = spans[k]
            behind[i] += chances[:, k, 0] * behind[j]
        counts = np.zeros_like(self.table)
        scale = n / np.maximum(ahead[length], 1e-300)
        for k, (i, j) in enumerate(spans):
            np.add.at(counts, (rows[:, k], languages), ahead[i] * chances[:, k, 0] * behind[j] * scale)
        return counts


def fit_languages(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    vocabulary_path: str | None = None,
) -> PieceModel:
    """Fit piece probabilities per language on labelled texts.

    Rows with a NULL text or language are ignored. At most about ``MAX_TEXTS_PER_LANGUAGE``
    texts per language are used, chosen by a hash of the text. Without labelled rows the
    model has no languages.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    pieces = vocabulary(vocabulary_path)
    model = PieceModel(languages, pieces, np.full((len(pieces), len(languages)), 1.0 / len(pieces)))
    if not languages:
        return model
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, MAX_TEXTS_PER_LANGUAGE / sizes[k]))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))
    words = Workspace(labelled.sparkSession, "language").store(
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTER + "+"), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n")),
        "word-counts",
    )
    for _ in range(PASSES):
        counts = words.mapInPandas(_expected_counts(model), "piece int, language int, n double")
        table = counts.groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        fitted = np.full((len(pieces), len(languages)), PIECE_PRIOR)
        fitted[table["piece"], table["language"]] += table["n"]
        model = PieceModel(languages, pieces, fitted / fitted.sum(axis=0))
    return model


def _expected_counts(model: PieceModel):
    """Per task, the expected count of every piece in every language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros_like(model.table)
        for batch in batches:
            batch = batch.assign(word=batch["word"].map(word_parts)).explode("word")
            for _, group in batch.groupby(batch["word"].str.len()):
                for start in range(0, len(group), WORDS_AT_ONCE):
                    same = group.iloc[start : start + WORDS_AT_ONCE]
                    languages = np.array([model.languages.index(x) for x in same["lang"]])
                    totals += model.expected_counts(same["word"].tolist(), languages, same["n"].to_numpy(dtype=float))
        piece, language = np.nonzero(totals[2:])
        yield pd.DataFrame({"piece": piece, "language": language, "n": totals[2:][piece, language]})

    return count


def identify_language(docs: DataFrame, model: PieceModel, text_column: str = "text") -> DataFrame:
    """``row`` (all columns of the document), ``lang_pred`` and ``score`` for every row.

    ``score`` is the probability of the predicted language given the whole text, with equal
    chances for every language before reading it. A NULL text, or one without a letter, is
    ``und`` with score 0, as is every text when the model has no languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        model, out = shared.value, []
        for scores in model.text_scores(texts.tolist()):
            top = int(np.argmax(scores))
            out.append((model.languages[top], 1.0 / math.fsum(np.exp(scores - scores[top]))))
        return pd.DataFrame(out, columns=["lang", "score"])

    known = F.col("text").rlike(LETTER) if model.languages else F.lit(False)
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    rows = rows.withColumn("known", F.coalesce(known, F.lit(False)))
    if model.languages:
        rows = rows.withColumn("best", best(F.when(F.col("known"), F.col("text")).otherwise("")))
    else:
        rows = rows.withColumn("best", F.lit(None).cast("struct<lang:string,score:double>"))
    return rows.select(
        "row",
        F.when(F.col("known"), F.col("best.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("known"), F.col("best.score")).otherwise(0.0).alias("score"),
    )


def keep_identified(docs: DataFrame, model: PieceModel, text_column: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Rows of ``docs`` whose text is in one of the model's languages with enough certainty."""
    found = identify_language(docs, model, text_column)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("row.*")
