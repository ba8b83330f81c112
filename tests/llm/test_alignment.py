"""Tokenizer alignment against comparing the byte ranges of all tokens."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from phonefeed.llm.alignment import FIGURES, align_tokenizers, match_tokens, piece_model_path
from phonefeed.llm.tokens import byte_letters
from phonefeed.sources.tables import read_table

ODD_TEXTS = [
    None, "", " ", "a▁b", "Hello  world\nfoo\tbar  ", "日本語のテキスト 😀 é ﬁ", "<|endoftext|> <s> don't we'll", " x  y",
    "supercalifragilistic" * 300, "\x00\x1c a\x1cb \x85c", "　wide space  x", "Hello  world\nfoo\tbar  ",
]


def expected(rows):
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    pairs, found = Counter(), []

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if second.is_byte(i) else text.replace("▁", " ").encode()

    def places(ids, parts):
        ends = list(accumulate(map(len, parts)))
        return list(zip([0, *ends], ends, ids))

    for doc, text in rows:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        a_parts = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_parts = [piece(i) for i in b]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == b" " + text.encode():
            found.append((doc, 0, 0, "", []))
            continue
        a_places, b_places = places(a, a_parts), places(b, b_parts)
        groups, links, start = [], [], 0
        for end in sorted({p[1] for p in a_places} & {p[1] for p in b_places}):
            left, right = [[p for p in side if start <= p[0] and p[1] <= end] for side in (a_places, b_places)]
            groups.append(",".join(str(p[2]) for p in left) + "|" + ",".join(str(p[2]) for p in right))
            links += [(x[2], y[2]) for x in left for y in right if x[0] < y[1] and y[0] < x[1]]
            start = end
        pairs.update(links)
        found.append((doc, len(a), len(b), ";".join(groups), links))
    most = Counter()
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    return Counter(
        (doc, n_a, n_b, groups.count(";") + bool(groups), len(links), sum(pairs[p] == most[p[1]] for p in links), sum(pairs[p] for p in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for doc, n_a, n_b, groups, links in found
    )


def test_alignment_equals_comparing_all_byte_ranges(spark, odd_dir):
    rows = [(i or None, text) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id")] * 2
    rows += [(r["doc_id"], r["text"]) for r in read_table(spark, odd_dir, "documents").where("length(text) < 2000").limit(200).collect()]
    docs = spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, block int")
    found = align_tokenizers(docs).select("doc_id", *FIGURES, "groups_sha256")
    assert Counter(tuple(r) for r in found.collect()) == expected(rows)
    assert align_tokenizers(docs.limit(0)).count() == 0


@given(st.sets(st.integers(1, 300), max_size=80), st.sets(st.integers(1, 300), max_size=80))
def test_galloping_finds_common_ends_and_overlaps(short, long):
    short, long = sorted((sorted(short | {301}), sorted(long | {301})), key=len)
    common, ends, first, last = match_tokens(np.array(short), np.array(long))
    assert common.tolist() == [e in long for e in short] and ends.tolist() == [e in short for e in long]
    spans = list(zip([0, *long], long))
    for start, end, low, high in zip([0, *short], short, first, last):
        assert spans[low : high + 1] == [s for s in spans if s[0] < end and start < s[1]]
