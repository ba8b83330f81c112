"""Importance resampling against computing and sorting every score."""

import hashlib
import math
import re
import zlib
from collections import Counter

from phonefeed.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def buckets(text, runs):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [
        zlib.crc32(" ".join(words[i : i + n]).encode()) % importance.BUCKETS for n in range(1, runs + 1) for i in range(len(words) - n + 1)
    ]


def expected(rows, target, percent, min_words, runs):
    docs, wanted = [(i, *buckets(text, runs)) for i, text in rows], Counter(b for text in target for b in buckets(text, runs)[1])
    raw = Counter(b for _, _, found in docs for b in found)
    raw_total, target_total = raw.total() + importance.BUCKETS, wanted.total() + importance.BUCKETS
    scored = []
    for i, n_words, found in docs:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * raw_total / ((raw[b] + 1) * target_total))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    able = sorted((r for r in scored if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    n = percent * len(able) // 100
    return Counter([(*r, k) for k, r in enumerate(able[:n], 1)] + [(*r, None) for r in able[n:]] + [(*r, None) for r in scored if r[1] < min_words])


def test_drawn_documents_equal_brute_force(spark):
    rows = [(i, " ".join(f"Word{(i * k) % 97}é" for k in range(i % 40))) for i in range(600)]
    rows += [(600, None), (601, ""), (602, "-- !"), (603, "long TEXT " * 50_000)] + rows[30:36] * 3
    target = ["word3é word5é", "word3é word7é text", None, "word3é"]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, score int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, min_words, runs in ((10, 20, 1), (37, 3, 2), (100, 0, 1)):
        found = importance.resample(docs, goal, percent, min_words, longest_run=runs)
        assert Counter(tuple(r) for r in found.collect()) == expected(rows, target, percent, min_words, runs)
    assert importance.resample(docs.limit(0), goal).count() == 0
    assert importance.resample(docs, goal.limit(0)).count() == len(rows)


def test_a_wrong_bracket_is_widened(spark, monkeypatch):
    scores = spark.range(5000).selectExpr("(id * id) % 1009 AS score").cache()
    monkeypatch.setattr(importance, "SKETCH_ACCURACY", 10)  # a sketch too coarse to be right at once
    ordered = sorted((r["score"] for r in scores.collect()), reverse=True)
    for wanted in (1, 2, 700, 4999, 5000):
        low, high, above = importance.bracket_cutoff(scores, wanted, 5000)
        assert low <= ordered[wanted - 1] <= high and above == sum(s > high for s in ordered)
