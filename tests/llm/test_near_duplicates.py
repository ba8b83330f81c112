"""Fingerprint groups against a brute-force comparison of all pairs."""

import random

import numpy as np

from phonefeed.llm import simhash
from phonefeed.llm.components import connected_components
from phonefeed.llm.storage import Workspace


def _groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_groups_equal_brute_force_with_odd_rows(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 2, 3, 200, 400]))) for _ in range(60)]
    texts += [t + " x" for t in texts[:40]] + texts[:5] + [None, "", " \t\n", "One two", "ONE TWO", "Ä b c"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.text_fingerprint(t) % 2**64 for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = _groups(near, range(len(texts)))
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in range(len(texts))}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_groups_stay_whole_when_tiles_are_cut_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 3)
    draw = random.Random(2)
    bits = sorted({sum(1 << b for b in draw.sample(range(12), draw.choice([2, 3, 4]))) for _ in range(90)})
    work = Workspace(spark, "test")
    points = work.store(spark.createDataFrame([(b, i) for i, b in enumerate(bits)], "bits long, id long"), "points")
    links = [tuple(r) for r in simhash.fingerprint_links(points, 1, work).collect()]
    near = [(a, b) for a in range(len(bits)) for b in range(a) if (bits[a] ^ bits[b]).bit_count() <= 1]
    assert _groups(links, range(len(bits))) == _groups(near, range(len(bits)))


def test_links_of_a_dense_tile_keep_every_connection():
    bits = np.array([0, 1, 3, 7, 15, 7 << 40, (7 << 40) | 1, 2**60 - 1], dtype=np.int64)
    ids = np.arange(10, 18)
    a, b = simhash.near_links(bits, bits, ids, ids, 1)
    groups = _groups(zip(a.tolist(), b.tolist()), ids.tolist())
    assert groups == {10: 10, 11: 10, 12: 10, 13: 10, 14: 10, 15: 15, 16: 15, 17: 17}


def test_components_of_long_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)] + [(None, 3), (5, 5)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    got = dict(map(tuple, connected_components(links, "a", "b", Workspace(spark, "test")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {7: 7} | {i: 7 for i in range(200, 260)}
    assert connected_components(links.limit(0), "a", "b", Workspace(spark, "test")).count() == 0


def test_no_documents_give_no_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
