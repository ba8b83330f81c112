"""Chat formatting: conversations as training windows of a token budget with a loss mask.

Prefix sums of the turns' tokens cut a conversation into spans at turn borders. Each span
becomes one window: the system turn, a few repeated turns of history, then the new turns,
all within one budget.
The loss mask covers the assistant texts among the new turns only, so each assistant text is
a target exactly once.

Control strings inside texts are broken by a backslash and can be restored exactly.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# The marks above and those of other common templates, without their first character.
CONTROL = r"([<\[])(?=\|(?:turn|text|end|im_start|im_end)\|>|/?s>|/?INST\]|</?SYS>>)"

WINDOW_TOKENS = 1024
HISTORY_TURNS = 2
# Share of a window's room beside the system turn that repeated turns may take.
HISTORY_SHARE = 0.25
MARK_TOKENS = 3
# Scripts written without spaces take about one token a letter, others one for a short word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
TOKEN = rf"[{UNSPACED}]|[\p{{L}}\p{{M}}\d&&[^{UNSPACED}]]{{1,8}}|[^\p{{L}}\p{{M}}\d\s]"


def escape(text: Column) -> Column:
    """Text without control strings; ``unescape`` restores it."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text given to ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def count_tokens(text: Column) -> Column:
    """Estimated tokens of a text: stretches of up to eight letters, and single symbols."""
    return F.regexp_count(text, F.lit(TOKEN))


def format_conversations(turns: DataFrame, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Training windows ``(conv_id, window, text, repeated, loss)`` of conversations.

    ``turns`` has columns conv_id, turn, role and text. ``repeated`` counts the turns at the
    start of the window that an earlier one already held. ``loss`` lists start and length of
    the target texts in code points. A window takes ``window_tokens`` at most, unless the
    system turn and one new turn alone are longer. NULL roles and texts count as empty. NULL
    turn numbers come first, equal ones are ordered by role and text, and repeated rows are
    turns of their own. Rows with a NULL conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", (count_tokens(F.col("text")) + MARK_TOKENS).cast("long"))
    rows = rows.select(
        "*",
        F.row_number().over(order).alias("n"),
        F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
        F.first(F.struct("role", "text", "tokens")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("first"),
    ).withColumn("start", F.col("end") - F.col("tokens"))
    # Turns inside one stretch of the prefix sum share a span; one across a border is alone.
    system_tokens = F.when(F.col("first.role") == "system", F.col("first.tokens")).otherwise(0)
    room = F.greatest(F.lit(window_tokens) - system_tokens, F.lit(1))
    rows = rows.withColumn("history", F.floor(room * HISTORY_SHARE)).withColumn("span_tokens", room - F.col("history"))
    stretch, last = F.floor(F.col("start") / F.col("span_tokens")), F.floor((F.col("end") - 1) / F.col("span_tokens"))
    rows = rows.withColumn("span", 2 * stretch + (stretch != last).cast("int"))

    own = F.struct(F.col("span").alias("window"), F.lit(False).alias("repeated"))
    places = [own]
    span_after = F.col("span")
    for k in range(1, HISTORY_TURNS + 1):
        next_span, next_start = F.lead("span", k).over(order), F.lead("start", k).over(order)
        rows = rows.withColumn(f"span{k}", next_span).withColumn(f"start{k}", next_start).withColumn(f"tokens{k}", F.lead("tokens", k).over(order))
        # A turn longer than a span needs the room of the history itself.
        fits = (F.col(f"start{k}") - F.col("start") <= F.col("history")) & (F.col(f"tokens{k}") <= F.col("span_tokens"))
        opens = (F.col(f"span{k}") != span_after) & fits
        places.append(F.when(opens, F.struct(F.col(f"span{k}").alias("window"), F.lit(True).alias("repeated"))))
        span_after = F.col(f"span{k}")
    placed = rows.withColumn("place", F.explode(F.array_compact(F.array(*places)))).select(
        "conv_id", "place.window", "n", "place.repeated", "role", "text", "first"
    )

    windows = placed.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("n", "repeated", "role", "text"))).alias("turns"), F.first("first").alias("first")
    )
    system = F.struct(F.lit(1).alias("n"), F.lit(True).alias("repeated"), F.col("first.role").alias("role"), F.col("first.text").alias("text"))
    lacks_system = (F.col("first.role") == "system") & (F.col("turns")[0]["n"] > 1)
    windows = windows.withColumn("turns", F.when(lacks_system, F.concat(F.array(system), "turns")).otherwise(F.col("turns")))
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
            escape(t["text"]).alias("body"),
            ((t["role"] == "assistant") & ~t["repeated"]).alias("target"),
        ),
    )
    windows = windows.withColumn("parts", parts).withColumn("pieces", F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))))
    spans = F.transform(
        "parts",
        lambda p, i: F.when(
            p["target"],
            F.struct(
                (F.length(F.array_join(F.slice("pieces", 1, i), "")) + F.length(p["head"])).alias("start"),
                F.length(p["body"]).alias("length"),
            ),
        ),
    )
    return windows.select(
        "conv_id",
        "window",
        F.array_join("pieces", "").alias("text"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("repeated"),
        F.array_compact(spans).alias("loss"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What formatted windows hold of each conversation, read back from their text and mask.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break per new turn),
    loss_chars, loss_sha256 (all target texts in order) and formatted_chars.
    """
    found = [F.regexp_extract_all("text", F.lit(r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"), F.lit(k)) for k in (1, 2)]
    read = windows.withColumn("roles", found[0]).withColumn("texts", found[1])
    new = F.slice(F.arrays_zip("roles", "texts"), F.col("repeated") + 1, F.greatest(F.size("roles") - F.col("repeated"), F.lit(0)))
    lines = F.transform(new, lambda t: F.concat(unescape(t["roles"]), F.lit("\n"), unescape(t["texts"]), F.lit("\n")))
    targets = F.transform("loss", lambda m: unescape(F.substring(F.col("text"), m["start"] + 1, m["length"])))
    read = read.select(
        "conv_id",
        F.struct("window", F.array_join(lines, "").alias("turns"), F.array_join(targets, "").alias("loss")).alias("part"),
        F.size(new).alias("new"),
        F.length("text").cast("long").alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("new").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    loss = F.array_join(F.col("parts.loss"), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(F.col("parts.turns"), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
