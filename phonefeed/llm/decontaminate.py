"""Benchmark decontamination by template windows.

A leaked question is often re-parameterised: other numbers, names or units in the same
sentence. Texts are therefore turned into templates, in which every number, unit and name
is a typed placeholder. All windows of five template tokens are hashed and joined with the
windows of the benchmark. A document holds an item when nearly all of the item's windows
turn up there in place, and when its slots are consistent: one value of the item always
became the same value in the document.

A window without a real word fits any list of numbers or names, so it is left out. Items
that are mostly such windows, or shorter than one, say too little as templates: they are
looked for word by word instead.

Everything is built from DataFrame functions. The benchmark's windows are broadcast only
when they are proven small; otherwise the join shuffles.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonefeed.llm.storage import Workspace
from phonefeed.operators.joins import broadcast_if_small

WINDOW_TOKENS = 5
MIN_COVERAGE = 0.8
# Share of an item's slot values that must map to one value each.
MIN_CONSISTENCY = 0.8
# Share of an item's windows that need a real word, or else the item is looked for verbatim.
MIN_WORDED = 0.5
# Tokens of a window of the verbatim search. A shorter item is only found as a whole document.
VERBATIM_TOKENS = 3
# Changed names an item may have per real word; two changed names are always allowed. Where all
# nouns have capitals, more changes than this make another sentence of the same build.
CHANGED_NAMES = 1 / 3
# A passage may drift by up to half of this many tokens (inserted or lost words).
DRIFT = 16

# Measures and currencies that make the word after a number a unit.
UNITS = "km|m|cm|mm|kg|g|mg|l|ml|s|ms|h|min|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|ft|inch(?:es)?|lbs?|gb|mb|tb|mah|mp|hz|mhz|ghz|w|kw|v|dollars?|euros?|rupees?|percent"

# One typed mark before each slot value; private-use characters do not occur in clean text.
NUMBER, UNIT, NAME = "\ue001", "\ue002", "\ue003"

# Common words that open a sentence and are no names there.
OPENERS = (
    "The|An|This|That|These|Those|There|Here|It|Its|He|She|They|We|You|His|Her|Their|Our|Your|My|Each|Every|All|Both|Some|Any|No|Not|One|"
    "What|Which|Who|Whose|Whom|When|Where|Why|How|If|Then|So|And|But|Or|For|From|In|On|At|By|To|Of|Off|With|Without|After|Before|During|"
    "While|Until|Since|Because|Although|As|About|Over|Under|Between|Is|Are|Was|Were|Do|Does|Did|Has|Have|Had|Can|Could|Would|Should|Let|"
    "Find|Calculate|Compute|Solve|Write|Give|Given|Suppose|Assume|Determine|Explain|Choose|Show|Prove|Consider|Use|Now|Next|First|Finally"
)
INNER_NAMES = r"(?<=[\p{Ll}\d,;] )\p{Lu}\p{Ll}+"
NAMES = rf"(?=\p{{Lu}}\p{{Ll}})(?:(?<=[\p{{Ll}}\d,;] )|(?<![\p{{L}}\p{{M}}\d'’])(?!(?:{OPENERS})(?!\p{{L}})))\p{{Lu}}\p{{Ll}}+"
# A document may join or split an item's sentences or lack its capitals, so each opening word
# of an item is looked for both as a name and as a plain word.
LOWER_OPENINGS = rf"(?<=^|[.!?]\s)(?!(?i:{OPENERS}|A|I)(?!\p{{L}}))\p{{Ll}}+"
ITEM_NAMES = (f"{NAMES}|{LOWER_OPENINGS}", INNER_NAMES)


def template_tokens(text: Column, names: str = NAMES) -> Column:
    """Tokens of a text in order: lower-case words, and slot values behind their type mark.

    A number is a run of digits with inner points and commas, a unit is a known measure
    after a number, and a name is what ``names`` matches: by default a capitalised word,
    except a common one that opens a sentence.
    """
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{NUMBER}-{NAME}]", " ")
    marked = F.regexp_replace(marked, names, NAME + "$0")
    marked = F.regexp_replace(marked, rf"(?i)(?<=\d) ?\b({UNITS})\b", f" {UNIT}$1")
    marked = F.regexp_replace(marked, r"(\d+(?:[.,]\d+)*)", f" {NUMBER}$1 ")
    # What is left between tokens is anything but letters, digits, marks and inner points.
    return F.array_remove(F.split(F.lower(marked), rf"[^\p{{L}}\p{{M}}\d{NUMBER}-{NAME}.,]+|[.,](?!\d)|(?<!\d)[.,]"), "")


def _kinds(tokens: Column) -> Column:
    """Template tokens without their slot values."""
    return F.split(F.regexp_replace(F.array_join(tokens, " "), rf"([{NUMBER}-{NAME}])\S*", "$1"), " ")


def _verbatim(tokens: Column) -> Column:
    """Template tokens without their marks: plain lower-case words, numbers and units."""
    return F.split(F.regexp_replace(F.array_join(tokens, " "), f"[{NUMBER}-{NAME}]", ""), " ")


def _is_word(kind: Column) -> Column:
    """Whether a template token is a real word rather than a placeholder."""
    return ~kind.isin(NUMBER, UNIT, NAME)


def _windows(rows: DataFrame, *keys: str, width: int = WINDOW_TOKENS, choices: bool = False, worded: bool = True) -> DataFrame:
    """``keys``, ``at`` and ``window`` (a hash) for every window of ``kinds``.

    A text with fewer tokens than a window has one window over all of them. With ``choices``,
    every place has an array of kinds, and each combination of them gives a window. With
    ``worded``, windows of placeholders only are left out.
    """
    n = F.greatest(F.size("kinds") - (width - 1), F.lit(1))
    parts = [F.slice("kinds", k + 1, n) for k in range(width)]
    names = [f"t{k}" for k in range(width)]
    # The outer form: Spark would filter by the size of the arrays first and so compute them twice.
    rows = rows.select(*keys, F.inline_outer(F.arrays_zip(F.sequence(F.lit(0), n - 1).alias("at"), *[p.alias(x) for p, x in zip(parts, names)])))
    rows = rows.toDF(*keys, "at", *names)
    for name in names if choices else ():
        rows = rows.withColumn(name, F.explode_outer(name))
    if worded:
        rows = rows.where(reduce(or_, (F.coalesce(_is_word(F.col(name)), F.lit(False)) for name in names)))
    return rows.select(*keys, "at", F.xxhash64(*names).alias("window"))


def _slots(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``at`` and ``value`` of every slot."""
    # The outer form, as a filter by size would compute the tokens of texts that a join drops.
    rows = rows.select(*keys, F.posexplode_outer("tokens").alias("at", "value"))
    return rows.where(F.col("value").rlike(f"^[{NUMBER}-{NAME}]"))


def _worded_places(kinds: Column) -> Column:
    """Places of the windows that hold a real word."""
    places = F.sequence(F.lit(0), F.greatest(F.size(kinds) - WINDOW_TOKENS, F.lit(0)))
    return F.filter(places, lambda at: F.exists(F.slice(kinds, at + 1, WINDOW_TOKENS), _is_word))


def _find_verbatim(texts: DataFrame, items: DataFrame, work: Workspace) -> DataFrame:
    """``(doc, item)`` of every item whose tokens all occur in a row in a document."""
    wanted = _windows(items.select("item", _verbatim(F.col("tokens")).alias("kinds")), "item", width=VERBATIM_TOKENS, worded=False)
    wanted = work.store(wanted.withColumnRenamed("at", "item_at"), "verbatim-windows")
    tokens = texts.select("doc", _verbatim(template_tokens(F.col("text"))).alias("kinds"))
    hits = _windows(tokens, "doc", width=VERBATIM_TOKENS, worded=False).join(broadcast_if_small(wanted), "window")
    found = hits.groupBy("doc", "item", (F.col("at") - F.col("item_at")).alias("drift")).agg(F.count_distinct("item_at").alias("found"))
    totals = wanted.groupBy("item").agg(F.count_distinct("item_at").alias("total"))
    return found.join(totals, "item").where("found = total").select("doc", "item").distinct()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """``(<id>, item_id, coverage, changed_slots)`` for every item that a document holds.

    ``coverage`` is the share of the item's windows found in the document (0.8 at least),
    ``changed_slots`` how many of its slot values differ there (0: a verbatim leak). Rows
    with a NULL id or a text without tokens (NULL, empty) match nothing. Items of equal
    text are all reported; repeated rows of a document or an item count once. Texts of any
    length are read whole.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    forms = F.array(*[template_tokens(F.col(item_text_column), names) for names in ITEM_NAMES])
    items = benchmark.select(F.col(item_column).alias("item"), forms.alias("forms"))
    items = items.where("item IS NOT NULL").distinct().select("item", F.col("forms")[0].alias("tokens"), "forms").where(F.size("tokens") > 0)
    items = items.withColumn("worded", _worded_places(_kinds(F.col("tokens"))))
    templated = (F.size("tokens") >= WINDOW_TOKENS) & (F.size("worded") >= MIN_WORDED * (F.size("tokens") - WINDOW_TOKENS + 1))
    all_items = work.store(items.withColumn("templated", templated), "items")
    items, others = all_items.where("templated"), all_items.where("NOT templated")
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).where("doc IS NOT NULL")

    named, plain = _kinds(F.col("forms")[0]), _kinds(F.col("forms")[1])
    choices = F.zip_with(named, plain, lambda a, b: F.array_distinct(F.array(a, b)))
    item_windows = _windows(items.select("item", "worded", choices.alias("kinds")), "item", "worded", choices=True)
    item_windows = item_windows.where(F.array_contains("worded", F.col("at"))).select("item", F.col("at").alias("item_at"), "window")
    item_windows = work.store(item_windows, "item-windows")
    tokens = texts.select("doc", template_tokens(F.col("text")).alias("tokens"))
    windows = _windows(tokens.select("doc", _kinds(F.col("tokens")).alias("kinds")), "doc")
    # Join on distinct windows first: few windows of the corpus occur in the benchmark.
    known = broadcast_if_small(item_windows.select("window").distinct())
    hits = windows.join(known, "window", "left_semi").join(broadcast_if_small(item_windows), "window")
    drift = F.col("at") - F.col("item_at")
    places = F.array(F.floor(drift / DRIFT) * 2, F.floor((drift + DRIFT // 2) / DRIFT) * 2 + 1)
    hits = work.store(hits.select("doc", "item", "at", "item_at", F.explode(places).alias("place")).distinct(), "hits")

    totals = item_windows.groupBy("item").agg(F.count_distinct("item_at").alias("total"))
    covered = hits.groupBy("doc", "item", "place").agg(F.count_distinct("item_at").alias("found")).join(totals, "item")
    covered = work.store(
        covered.select("doc", "item", "place", (F.col("found") / F.col("total")).alias("coverage")).where(
            F.col("coverage") >= MIN_COVERAGE
        ),
        "covered",
    )

    # Runs: stretches of a covered item that the document holds with one drift. Where an item
    # repeats its own template, several runs cover a slot, and only the longest one is its place
    # (of equally long runs, the one with the fewest changes).
    order = Window.partitionBy("doc", "item", "place", "drift").orderBy("item_at")
    runs = hits.join(covered, ["doc", "item", "place"]).select("doc", "item", "place", "item_at", (F.col("at") - F.col("item_at")).alias("drift"))
    runs = runs.withColumn("run", F.col("item_at") - F.row_number().over(order)).groupBy("doc", "item", "place", "drift", "run")
    runs = runs.agg(F.min("item_at").alias("first"), F.max("item_at").alias("last")).withColumn("length", F.col("last") - F.col("first"))
    # A slot that no window covers goes with the last window before it, or else the first one.
    slots = _slots(items, "item", "worded").withColumnsRenamed({"at": "slot_at", "value": "item_value"})
    before = F.array_max(F.filter("worded", lambda at: at <= F.col("slot_at")))
    slots = slots.select("item", "slot_at", "item_value", F.coalesce(before, F.col("worded")[0]).alias("beside"))
    aligned = runs.join(slots, "item").where(
        F.col("slot_at").between(F.col("first"), F.col("last") + WINDOW_TOKENS - 1) | F.col("beside").between(F.col("first"), F.col("last"))
    )
    aligned = aligned.withColumn("at", F.col("slot_at") + F.col("drift"))
    wanted = texts.join(covered.select("doc").distinct(), "doc", "left_semi")
    values = _slots(wanted.select("doc", template_tokens(F.col("text")).alias("tokens")), "doc")
    same = F.sum((F.col("value") == F.col("item_value")).cast("int")).over(Window.partitionBy("doc", "item", "place", "drift", "run"))
    mapped = (
        aligned.join(values, ["doc", "at"])
        .withColumn("same", same)
        .groupBy("doc", "item", "place", "slot_at", "item_value")
        .agg(F.max_by("value", F.struct("length", "same", "drift")).alias("value"))
        .groupBy("doc", "item", "place", "item_value")
        .agg(F.count_distinct("value").alias("values"), F.max((F.col("value") != F.col("item_value")).cast("int")).alias("changed"))
        .groupBy("doc", "item", "place")
        .agg(
            F.avg((F.col("values") == 1).cast("int")).alias("consistency"),
            F.sum("changed").alias("changed"),
            F.sum(F.when(F.col("item_value").startswith(NAME), F.col("changed"))).alias("changed_names"),
        )
    )
    words = items.select("item", F.size(F.filter(_kinds(F.col("tokens")), _is_word)).alias("words"))
    found = (
        covered.join(mapped, ["doc", "item", "place"], "left")
        .where(F.coalesce("consistency", F.lit(1.0)) >= MIN_CONSISTENCY)
        .join(words, "item")
        .where(F.coalesce("changed_names", F.lit(0)) <= F.greatest(F.lit(2.0), F.col("words") * CHANGED_NAMES))
        .groupBy("doc", "item")
        .agg(F.max("coverage").alias("coverage"), F.min(F.coalesce("changed", F.lit(0))).alias("changed_slots"))
    )
    if not others.isEmpty():
        found = found.union(_find_verbatim(texts, others, work).select("doc", "item", F.lit(1.0), F.lit(0).cast("long")))
    return found.withColumnsRenamed({"doc": id_column, "item": item_column})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = find_leaks(docs, benchmark, id_column, text_column)
    return docs.join(leaks.select(id_column).distinct(), id_column, "left_anti").select(*docs.columns)
