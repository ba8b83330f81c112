"""Toxicity scores from a weighted finite-state grammar over clauses.

A word alone says little: "you idiot", "not an idiot" and "he called it idiotic" differ. The
grammar composes small transducers for insults, threats, targets, negation and reported
speech into one machine. It reads each clause once and weighs every insult by its
surroundings; the matched clauses of a text add up to its evidence, and a logistic curve
turns evidence and length into a score between 0 and 1.

The insult lexicon is learned from labelled texts: words and word beginnings that are
reliably more frequent in toxic texts, judged by the lower end of a confidence interval.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonefeed.llm.storage import Workspace

TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)*|[.!?;:\n]")
CLAUSE_ENDS = frozenset(".!?;:\n")

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
# Function words of the grammar, in English, German, French and Spanish.
CLASS_WORDS = {
    THREAT: "kill hurt destroy beat shoot stab töten schlagen tuer frapper matar golpear",
    TARGET: "you your yours he she they him her them du dich ihr euch tu te toi vous tú ti usted ustedes",
    NEGATION: "not no never none isn't aren't wasn't don't nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says called calls wrote quoted claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}

# Labelled texts used for fitting; more are sampled down by a hash.
MAX_LABELLED = 12_000
PREFIXES = range(3, 8)
MIN_TOXIC_TEXTS = 2
# A term counts as an insult when its share of toxic texts is surely at least this.
MIN_SHARE = 0.5
CONFIDENCE = 1.64
REMEMBERED_WORDS = 500_000
TOXIC_SCORE = 0.7


class Transducer:
    """Reads word classes and gives each word a factor; state 0 is where a clause starts."""

    def __init__(self, moves: list[list[tuple[int, float]]]):
        self.moves = moves  # for each state and class: next state and factor

    def compose(self, other: Transducer) -> Transducer:
        """The machine that runs both and multiplies their factors."""
        width = len(other.moves)
        return Transducer(
            [
                [(a * width + b, x * y) for (a, x), (b, y) in zip(left, right)]
                for left, right in product(self.moves, other.moves)
            ]
        )


def _near(cue: int, affected: int, span: int, factor: float, otherwise: float = 1.0) -> Transducer:
    """Gives ``affected`` words the ``factor`` for ``span`` words after a ``cue``, else ``otherwise``."""
    moves = []
    for left in range(span + 1):
        row = [(max(0, left - 1), 1.0)] * 6
        row[affected] = (max(0, left - 1), factor if left else otherwise)
        row[cue] = (span, row[cue][1])
        moves.append(row)
    return Transducer(moves)


# An insult counts less unless it is aimed at someone, and a threat needs someone it is aimed at
# (it is weighed at that word). Negation and reported speech weaken both.
GRAMMAR = (
    _near(TARGET, INSULT, 4, 1.25, otherwise=0.75)
    .compose(_near(THREAT, TARGET, 3, 1.0, otherwise=0.0))
    .compose(_near(NEGATION, INSULT, 5, 0.5))
    .compose(_near(NEGATION, TARGET, 4, 0.3))
    .compose(_near(REPORT, INSULT, 6, 0.6))
    .compose(_near(REPORT, TARGET, 6, 0.6))
)


class ToxicityModel:
    """Learned insult terms with their evidence, and the curve from evidence to score."""

    def __init__(self, terms: dict[str, float], curve: np.ndarray | None = None):
        self.terms = terms
        self.curve = curve
        self.remembered: dict[str, tuple[int, float]] = {}

    def __getstate__(self):
        return self.terms, self.curve

    def __setstate__(self, state):
        self.__init__(*state)

    def word(self, word: str) -> tuple[int, float]:
        """Class and evidence of a lower-case word."""
        found = self.remembered.get(word)
        if found is None:
            begins = [self.terms.get(word[:k] + "*", 0.0) for k in PREFIXES if len(word) > k]
            evidence = max(self.terms.get(word, 0.0), *begins, 0.0)
            kind = INSULT if evidence else next((k for k, words in WORDS_BY_CLASS.items() if word in words), OTHER)
            found = kind, evidence if kind == INSULT else float(kind == TARGET)
            if len(self.remembered) >= REMEMBERED_WORDS:
                self.remembered.clear()
            self.remembered[word] = found
        return found

    def evidence(self, text: str) -> tuple[float, int]:
        """Summed weight of the matched clauses, and the number of words and clause ends."""
        tokens = TOKEN.findall(text.lower())
        look, total = self.remembered, 0.0
        classes = [look.get(t) or self.word(t) for t in tokens]
        state = 0
        if any(c[0] == INSULT or c[0] == THREAT for c in classes):
            for token, (kind, weight) in zip(tokens, classes):
                if token in CLAUSE_ENDS:
                    state = 0
                    continue
                state, factor = GRAMMAR.moves[state][kind]
                total += weight * factor
        return total, len(tokens)

    def score(self, text: str) -> float:
        """Probability that a text is toxic (0 for a model without labels)."""
        if self.curve is None:
            return 0.0
        return float(1 / (1 + np.exp(-_inputs(*self.evidence(text)) @ self.curve)))


WORDS_BY_CLASS = {kind: frozenset(words.split()) for kind, words in CLASS_WORDS.items()}


def _inputs(evidence, n_words) -> np.ndarray:
    """What the logistic curve sees of a text."""
    return np.stack([np.ones_like(evidence, dtype=float), np.sqrt(evidence), np.log1p(n_words) / 10], axis=-1)


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts and toxic texts per term and fold, for a few hundred texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            seen: Counter = Counter()
            toxic: Counter = Counter()
            for text, label, fold in batch.iloc[start : start + 500][["text", "toxic", "fold"]].itertuples(index=False):
                words = {t for t in TOKEN.findall(text.lower()) if t not in CLAUSE_ENDS}
                terms = words | {w[:k] + "*" for w in words for k in PREFIXES if len(w) > k}
                seen.update((t, fold) for t in terms)
                if label:
                    toxic.update((t, fold) for t in terms)
            rows = [(term, fold, n, toxic[term, fold]) for (term, fold), n in seen.items()]
            yield pd.DataFrame(rows, columns=["term", "fold", "n", "toxic"])


def _lowest_share(toxic, n):
    """Lower end of the confidence interval of a share (Wilson score); works on columns and arrays."""
    z = CONFIDENCE
    share = toxic / n
    return (share + z * z / (2 * n) - z * ((share * (1 - share) + z * z / (4 * n)) / n) ** 0.5) / (1 + z * z / n)


def _evidence_terms(table: pd.DataFrame, toxic: str, n: str) -> dict[str, float]:
    rows = table[table[toxic] >= MIN_TOXIC_TEXTS]
    share = _lowest_share(rows[toxic].to_numpy(float), rows[n].to_numpy(float))
    return {t: -np.log1p(-s) for t, s in zip(rows["term"], share) if s >= MIN_SHARE}


def labelled_texts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """Texts and labels of ``MAX_LABELLED`` labelled documents chosen by a hash of their id, stored.

    Labels are chosen before any text is read, so only the chosen texts move.
    """
    chosen = labels.select(id_column, label_column).dropna().orderBy(F.xxhash64(id_column), id_column).limit(MAX_LABELLED)
    found = docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)  # bounded by the limit above
    return Workspace(docs.sparkSession, "toxicity").store(found.select(text_column, label_column), "labelled")


def fit_toxicity(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit lexicon and curve on texts labelled 1 (toxic) or 0; rows with a NULL are ignored.

    At most about ``MAX_LABELLED`` texts are used. The curve is fitted on evidence from the
    other half's lexicon, so it knows how far learned terms can be trusted on new texts.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("toxic")).dropna()
    share = min(1.0, MAX_LABELLED / max(1, rows.count()))
    key = F.xxhash64("text")
    rows = rows.where(F.pmod(key, F.lit(1 << 20)) < int(share * (1 << 20))).withColumn("fold", F.pmod(F.shiftright(key, 20), F.lit(2)).cast("int"))
    counts = rows.mapInPandas(_term_counts, "term string, fold int, n long, toxic long")
    sides = [F.sum(F.when(F.col("fold") == f, F.col(c)).otherwise(0)).alias(f"{c}{f}") for c in ("n", "toxic") for f in (0, 1)]
    table = counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"), *sides)
    useful = [(F.col(t) >= MIN_TOXIC_TEXTS) & (F.col(t) / F.col(n) >= MIN_SHARE) for t, n in (("toxic", "n"), ("toxic0", "n0"), ("toxic1", "n1"))]
    table = table.where(useful[0] | useful[1] | useful[2]).toPandas()
    model = ToxicityModel(_evidence_terms(table, "toxic", "n"))
    # Texts of one fold are read with the lexicon of the other.
    halves = [ToxicityModel(_evidence_terms(table, f"toxic{1 - f}", f"n{1 - f}")) for f in (0, 1)]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [halves[fold].evidence(text) for text, fold in zip(batch["text"], batch["fold"])]
            yield pd.DataFrame(found, columns=["evidence", "words"]).assign(toxic=batch["toxic"].to_numpy())

    texts = rows.mapInPandas(read, "evidence double, words long, toxic int").toPandas()
    if texts["toxic"].nunique() == 2:
        model.curve = _fit_curve(_inputs(texts["evidence"].to_numpy(), texts["words"].to_numpy()), texts["toxic"].to_numpy())
    return model


def _fit_curve(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (chance - labels) + 0.1 * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``row`` (all columns of the document), ``score`` and ``predicted`` for every row.

    ``predicted`` is 1 from a score of 0.7 on. NULL texts count as empty, and empty texts
    get the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    rows = docs.select(F.struct("*").alias("row"), score(F.coalesce(text_column, F.lit(""))).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
