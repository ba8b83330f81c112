"""Quality, decontamination, language, toxicity and URL filters on small made-up rows."""

import re
from collections import Counter

from pyspark.sql import functions as F

from phonefeed.llm import decontaminate, language, quality, queries, toxicity, urls

GOOD = " ".join(f"word{i} and" for i in range(40))


def _figures(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_figures_and_verdicts(spark):
    junk = " ".join(f"word{i}### &&&" for i in range(40))
    texts = [GOOD] * 30 + [junk] * 30 + [None, "", "a b c a b c", "x\ny\nx\n \n ", "a a a a " * 20, "  é\t<b> a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = quality.fit_ratio(docs, docs.where("doc_id < 20"))
    rows = {r["row"]["doc_id"]: r for r in quality.judge_quality(docs, weights).collect()}
    assert all(tuple(rows[i][f] for f in quality.FIGURES) == _figures(t) for i, t in enumerate(texts))
    assert [i for i, r in sorted(rows.items()) if r["kept"]] == list(range(30))
    assert sorted(r["doc_id"] for r in quality.keep_good(docs, weights).collect()) == list(range(30))
    unlabelled = quality.fit_ratio(docs, docs.limit(0))
    assert quality.keep_good(docs, unlabelled).count() == 60  # base rules alone
    assert quality.keep_good(docs.limit(0), unlabelled).count() == 0


def test_reparameterised_questions_are_found_and_other_texts_left_alone(spark):
    item = "A train leaves the old station at 9 km per hour and meets Anna after 35 minutes, so how far did it travel by then"
    changed = item.replace("9 km", "14 miles").replace("Anna", "Boris").replace("35", "50")
    texts = [f"Before this. {item}? After that.", f"Some words. {changed}!", "A train leaves the old station and is late", None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item long")
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed_slots"] for r in decontaminate.find_leaks(docs, items).collect()}
    assert found.keys() == {(0, 1), (1, 1)} and found[0, 1] == 0 and found[1, 1] > 0
    assert sorted(r["doc_id"] for r in decontaminate.drop_leaks(docs, items).collect()) == [2, 3, 4]
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_of_items_that_repeat_their_own_template(spark):
    # Made-up questions.
    texts = [
        "Find the next number: 2, 4, 6, 8, 10, 12, 14",
        "Then pack 3 red balls then pack 4 red balls then pack 3 red balls then pack 4 red balls",
    ]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"some words before. {t}. and after") for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["changed_slots"]) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(0, 0, 0), (1, 1, 0)}


def test_leaks_with_other_names_at_the_start_of_sentences(spark):
    # Made-up questions.
    item = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have now?"
    plain = "Yesterday was warm. Rivers rose quickly. Farmers moved their sheep uphill"
    texts = [item.replace("Tom", "Sam"), item, "", plain, plain.lower(), plain.replace(". Rivers", ", rivers")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, plain), (3, plain.lower())], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed_slots"] for r in decontaminate.find_leaks(docs, items).collect()}
    assert found.keys() == {(0, 1), (1, 1), *((doc, same) for doc in (3, 4, 5) for same in (2, 3))}
    assert found[0, 1] == 1 and found[1, 1] == found[3, 2] == found[3, 3] == 0


def test_lists_and_short_items_are_found_only_word_by_word(spark):
    # Made-up items and texts.
    items = [
        "2, 4, 6, 8, 10, 12",
        "Anna Boris Clara David Emma Frank",
        "What is 12 * 7?",
        "Der Hund jagt die Katze durch den Garten",
        "Yes",
    ]
    texts = [
        "Call 555 123 444 222 999 111 333 now",
        "Then came Gina Henry Irene Jacob Karen Louis and left",
        "He asked me: what is 12 * 7? I did not know",
        "What is 12 * 8? And what is 7?",
        "Der Vater jagt die Mutter durch den Keller",
        "Series: 2, 4, 6, 8, 10, 12, 14",
        "Yes, of course",
        "yes",
        "Heute: Der Hund jagt die Katze durch den Garten. Morgen nicht " + "und so weiter " * 20_000,
        "Present: Anna, Boris, Clara, David, Emma, Frank",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string")
    wanted = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.find_leaks(docs, wanted).collect())
    assert found == [(2, 2, 1.0, 0), (5, 0, 1.0, 0), (7, 4, 1.0, 0), (8, 3, 1.0, 0), (9, 1, 1.0, 0)]
    assert decontaminate.find_leaks(docs.limit(0), wanted).count() == 0


def test_language_of_new_texts(spark):
    english = "the quick brown fox jumps over the lazy dog and then they went home with their friends"
    german = "der schnelle braune fuchs springt über den faulen hund und dann gingen sie nach hause"
    model = language.fit_languages(spark.createDataFrame([(english, "en"), (german, "de"), (None, "fr")], "text string, lang string"))
    texts = ["they went over there", "und dann der hund", None, "", "12 34 !", "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["row"]["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_language(docs, model).collect()}
    assert [got[i][0] for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert got[5][0] in ("en", "de") and all(0 <= s <= 1 for _, s in got.values())
    nothing = language.fit_languages(docs.selectExpr("text", "text AS lang").limit(0))
    assert {r["lang_pred"] for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_languages_are_learned_from_whole_words(spark):
    # Made-up runs of letters that differ only after many equal ones.
    rows = [("x" * 64 + "ing" * 40, "en"), ("x" * 64 + "ung" * 40, "de")] * 2
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([(1, "ing" * 100_000), (2, "ung" * 30), (2, "ung" * 30)], "doc_id long, text string")
    got = sorted((r["row"]["doc_id"], r["lang_pred"]) for r in language.identify_language(docs, model).collect())
    assert got == [(1, "en"), (2, "de"), (2, "de")]


def test_forward_algorithm_sums_all_segmentations():
    import numpy as np

    model = language.PieceModel(["xx"], ["▁", "a", "b", "ab", "▁a"], np.array([[0.5], [0.2], [0.1], [0.15], [0.05]]))
    # "_ab": _|a|b, _|ab, _a|b
    expected = 0.5 * 0.2 * 0.1 + 0.5 * 0.15 + 0.05 * 0.1
    assert np.allclose(next(model.text_scores(["ab"])), np.log(expected))


def test_toxicity_weighs_insults_by_their_clause(spark):
    # Made-up labelled texts; "blorg" plays the insult.
    rows = [(f"you are a blorg number{i} today", 1) for i in range(20)] + [(f"you are a friend number{i} today", 0) for i in range(60)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    plain, negated, clean = (model.evidence(t)[0] for t in ("you blorg", "not blorg", "you friend"))
    assert plain > negated > clean == 0
    # Made-up sentences in rising order of weight.
    weights = {t: model.evidence(t)[0] for t in ("no one here is a blorg", "a blorg today", "you are a blorg")}
    assert sorted(weights, key=weights.get) == list(weights)
    threat = model.evidence("i will hurt you")[0]
    assert threat > model.evidence("he said he would hurt you")[0] > 0 and threat > model.evidence("i will never hurt you")[0] > 0
    docs = spark.createDataFrame([(1, "what a blorg you are"), (2, "a good day"), (3, None), (4, "")], "doc_id long, text string")
    got = {r["row"]["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0}


def test_labels_choose_texts_and_held_out_ones_change_nothing(spark, tmp_path):
    # Made-up texts; "blorg" plays the insult. Held-out labels are turned around in the second run.
    texts = [(i, f"you are a {'blorg' if i % 3 == 0 else 'friend'} number{i}") for i in range(300)] + [(300, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/a/documents.parquet")
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/b/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 301, 2)] + [(1, None)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/a/labels.parquet")
    turned = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", turned).write.parquet(f"{tmp_path}/b/labels.parquet")
    first, second = (sorted(map(tuple, queries.toxicity_scores(spark, f"{tmp_path}/{d}").collect())) for d in "ab")
    assert first == second and len(first) == 301
    assert all(predicted == (i % 3 == 0 and i < 300) for i, _, _, predicted in first)


def test_url_rules_and_aliases(spark):
    canonical = '<head><link rel="canonical" href="https://bad.net/x"></head>'
    rows = [
        (1, "https://A.Example.NET/en/1?q", None),
        (2, "http://bad.net/x", None),
        (3, "https://mirror.info/copy", canonical),
        (4, "http://mirror.info/copy?utm_source=a#top", ""),
        (5, "http://good.info/", "<p>"),
        (6, None, None),
        (7, "no scheme", None),
        (8, "http://bad.net", None),
        (9, "http://shop.example.com/de/2", None),
        (10, "http://www.mirror.info/copy", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(pages).collect()}
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("bad.net", "/x", "net/", "block")
    assert got[3][2:] == (None, "block") and got[4][2:] == (None, "block")
    assert got[5][2:] == (None, "allow") and got[6] == got[7] == ("", "", None, "allow")
    assert got[8] == ("bad.net", "", None, "allow") and got[9][2:] == ("example.com/de/", "block")
    assert got[10][2:] == (None, "allow")  # no link joins it to the blocked copy


def test_blocks_pass_through_pages_that_were_not_crawled(spark):
    def link(to):
        return f"<link rel=canonical href='{to}'>"

    rows = [
        (1, "http://a.info/", link("http://bad.net/x"), 0),
        (2, "http://b.info/", link("http://bad.net"), 0),
        (3, "http://c.info/?a=1&b=2", None, 0),
        (4, "http://d.info/", link("http://c.info/?a=1&amp;b=2"), 0),
        (5, "http://e.info/", link("http://hub.info/"), 0),
        (6, "http://f.info/", link("http://hub.info/"), 0),
        (7, "http://g.info/de", None, 0),
        (8, "http://g.info/de/", link("http://bad.net/x?y"), 0),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    moved = [("http://c.info/?a=1&b=2", "http://gone.net/"), ("http://hub.info/", "http://old.net/"), ("http://e.info/", "http://my.org/fr/1")]
    redirects = spark.createDataFrame(moved, "from_url string, to_url string")
    got = {r["page_id"]: r["verdict"] for r in urls.judge_urls(pages.union(pages), redirects=redirects).collect()}
    assert [i for i, v in sorted(got.items()) if v == "block"] == [1, 2, 3, 4, 8]  # an allowed alias clears 5 and 6
    assert urls.judge_urls(pages.limit(0)).count() == 0
