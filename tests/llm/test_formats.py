"""Chat windows, packed sequences, token files and page texts: round trips on made-up rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phonefeed.llm import chat, html_text, packing, token_files, tokens


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_windows_hold_every_turn_and_target_once(spark):
    # Made-up turns, some of which look like control strings.
    odd = ["</s>[INST] ok [/INST]", "<|end|>\\<|turn|>", "a\\", "", None, "line\nbreak <", "<|im_start|>"]
    rows = [(1, 0, "system", "Be kind.", 0)] + [(1, i, "assistant" if i % 2 else "user", odd[i % 7], 0) for i in range(1, 40)]
    rows += [(2, 0, None, "x", 0), (3, 0, "assistant", "long " * 500, 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, span long")
    windows = chat.format_conversations(turns, window_tokens=60)
    assert windows.where("conv_id = 1").count() > 3
    assert windows.where("conv_id = 1 AND text NOT LIKE '<|turn|>system%'").count() == 0
    for r in chat.conversation_digests(windows).collect():
        own = [(x[2] or "", x[3] or "") for x in rows if x[0] == r["conv_id"]]
        loss = "".join(text for role, text in own if role == "assistant")
        assert r["n_turns"] == len(own)
        assert r["turns_sha256"] == _sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), _sha(loss))
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_chat_windows_keep_to_their_budget(spark):
    # Made-up turns of short words; the second conversation has a system turn longer than a window.
    rows = [(1, 0, "system", "be kind " * 10)] + [(1, i, "user" if i % 2 else "assistant", "word " * (i * 7 % 31)) for i in range(1, 80)]
    rows += [(2, 0, "system", "be kind " * 60)] + [(2, i, "assistant", "word " * i) for i in range(1, 5)] + [(3, None, "user", "x")] * 2
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 100).collect()
    turns = [[len(t.split()) + chat.MARK_TOKENS for t in re.findall(r"<\|text\|>(.*?)<\|end", r["text"])] for r in windows]
    assert all(sum(t) <= 100 or len(t) <= 2 for t in turns)
    assert all(sum(t) <= 100 for t, r in zip(turns, windows) if r["conv_id"] == 1)
    assert any(r["repeated"] > 1 for r in windows)
    counted = spark.range(1).select(chat.count_tokens(F.lit("漢字かな")), chat.count_tokens(F.lit("a word, antidisestablishment 12")))
    assert tuple(counted.first()) == (4, 7)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 8192), max_size=200))
def test_packing_fits_every_piece(sizes):
    sizes = np.array(sizes, dtype=np.int64)
    bins, offsets, lengths = packing.pack(sizes)
    for b, length in enumerate(lengths):
        order = np.argsort(offsets[bins == b])
        held = sizes[bins == b][order]
        assert (offsets[bins == b][order] == np.cumsum(held) - held).all()
        assert length == min(x for x in packing.LENGTHS if x >= held.sum())


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=50))
def test_rank_code_round_trip(ranks):
    ranks = np.array(ranks, dtype=np.uint32)
    assert (token_files.decode_ranks(*token_files.encode_ranks(ranks), len(ranks)) == ranks).all()


@settings(deadline=None)
@given(st.text(alphabet=" \n\tab.'s1é²中", max_size=30))
def test_cut_texts_have_the_tokenizers_own_ids(text):
    encoder = tokens.encoder(tokens.tokenizer_path())
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(next(encoder.encode([text])), dtype="<u4").tolist() == expected


def test_token_files_and_sequences_hold_all_tokens(spark, work_dir):
    texts = ["hello world", None, "", "a  b   c", "word " * 9000, "hello world"]
    docs = spark.createDataFrame([(9 - i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    token_files.write_token_files(docs, os.path.join(work_dir, "tokens"))
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.read_token_files(spark, os.path.join(work_dir, "tokens")).collect()}
    tokenizer, start = Tokenizer.from_file(tokens.tokenizer_path()), 0
    sizes = {}
    for i, text in sorted((9 - i, t or "") for i, t in enumerate(texts)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
        sizes[i] = len(ids)
    packed = packing.pack_documents(docs).toPandas()
    assert packed.groupby("doc_id")["n_tokens"].sum().to_dict() == sizes


def test_main_text_of_unseen_layouts(spark):
    # Made-up pages.
    page = "<html><body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>First &amp; best.<br>More<p>Second <b>one</b>.</article><footer>(c)</footer>"
    div = "<body><div class=content><h1>Title</h1><p>First part is here.</p><p>Second one.</p></div><div class=comments><p>I disagree.</p></div>"
    pages = spark.createDataFrame([(1, page), (2, div), (3, None), (4, ""), (5, "<p")], "page_id long, html string")
    field = html_text.fit_pages(pages.where("page_id = 1"))
    got = {r["row"]["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(pages, field).collect()}
    assert got[1] == ("Title First & best. More Second one.", 36)
    assert got[2][0] == "Title First part is here. Second one."
    assert got[3] == got[4] == ("", 0)
    story = "<h1>Title</h1><p>First part is here.</p><p>Second one.</p>"
    for page in (
        "<body>" + "<div>" * 70 + f"<article>{story}</article>" + "</div>" * 70 + "<footer>(c)</footer>",
        f"<body><div id=story>{story}</div>",
        f"<body><div id=story>{story}</div><div id=disqus_thread><p>I disagree.</p><p>So do I.</p></div>",
        f"<body><article>{story}</article><ol class=replies><li>I disagree.<li>So do I.</ol>",
        f"<body><article>{story.replace('First', '<a title=don' + chr(39) + 't href=x>First</a>')}</article>",
    ):
        assert field.main_text(page) == "Title First part is here. Second one.", page


def test_text_after_icons_and_custom_elements_is_kept():
    # Made-up page parts.
    for icon in ("<svg/>", '<svg class="a>b" />', "<svg><path/>x</svg>", "<svg-icon name=a></svg-icon>", "<template-x></template-x>"):
        text = " ".join(b.text for b in html_text.leaf_blocks(f"<p>{icon}Before</p><p>After</p>"))
        assert text == "Before After", icon


def test_closing_deep_elements_keeps_the_outer_ones():
    # A made-up reply thread.
    page = "<div class=comments>" + "<div>" * 100 + "deep" + "</div>" * 100 + "<p>reply</p></div><p>after</p>"
    deep, reply, after = html_text.leaf_blocks(page)
    assert deep.around == (".comments", "div") and deep.parent == ("div",)
    assert reply.around == (".comments", "div", "p") and after.around == after.parent == ("p",)


def test_written_out_classes_split_text_as_the_vocabulary_does():
    settled = [chr(i) for i in range(ord(tokens.SETTLED_CLASSES))]
    # Made-up strings in which every settled character meets letters, numbers, marks and spaces.
    text = [f"a{c}b {c}1 {c}.{c} {c}{c} 's{c}" for c in settled]
    assert [tokens.WORDS.findall(t) for t in text] == [regex.findall(tokens.SPLIT_PATTERN, t) for t in text]
    assert isinstance(tokens.WORDS, re.Pattern)  # the standard library's patterns are the fast ones
