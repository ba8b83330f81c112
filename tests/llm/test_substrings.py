"""Passage removal against comparing every window of every text."""

import random
import re
from collections import Counter

from phonefeed.llm.substrings import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, min_words):
    earliest, texts = {}, [(i, WORD.findall(text or "")) for i, text in rows]
    for i, words in texts:
        for p in range(len(words) - min_words + 1 if i is not None else 0):
            window = tuple(words[p : p + min_words])
            earliest[window] = min(earliest.get(window, i), i)
    out = Counter()
    for i, words in texts:
        gone = set()
        for p in range(len(words) - min_words + 1 if i is not None else 0):
            if earliest[tuple(words[p : p + min_words])] < i:
                gone.update(range(p, p + min_words))
        out[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    return out


def made_up_texts(seed):
    """Texts glued together from stretches of a few long passages, with repeated words and odd rows."""
    pick = random.Random(seed)
    rows = []
    for i in range(250):
        words = []
        for _ in range(pick.randint(0, 6)):
            passage, start = pick.randint(0, 25), pick.randint(0, 30)
            words += [f"w{passage}x{k}" for k in range(start, start + pick.randint(1, 40))]
            words += ["a"] * (pick.randint(1, 40) if pick.random() < 0.3 else 0)
        rows.append((pick.choice([None, *range(200)]) if i % 9 == 0 else i, pick.choice(" \n\t").join(words) if i % 17 else None))
    return rows + rows[:20]


def test_removed_words_equal_brute_force(spark):
    rows = made_up_texts(1)
    long_text = " ".join(f"n{k}" for k in range(60_000))
    rows += [(1000, "start " + long_text), (1001, long_text + " end"), (1002, "Ünï code " * 30), (1003, "Ünï code " * 30)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, seed string, owner int")
    for min_words, seed_words in ((15, 5), (50, 12)):
        found = remove_repeats(docs, min_words=min_words, seed_words=seed_words)
        assert Counter(tuple(r) for r in found.collect()) == expected(rows, min_words)


def test_no_rows_and_text_ids(spark):
    docs = spark.createDataFrame([("b", "x " * 60), ("a", "x " * 55)], "name string, body string")
    found = {r["name"]: r["n_removed"] for r in remove_repeats(docs, "name", "body").collect()}
    assert found == {"a": 0, "b": 60}
    assert remove_repeats(docs.limit(0), "name", "body").count() == 0
