"""Main text of web pages by a linear-chain conditional random field over their blocks.

A page is read as a sequence of leaf blocks: stretches of text not broken by a block-level
tag. Each block is described by the tags, classes and ids around it and by its text. The
field scores every block and every step from one block to the next, and Viterbi decoding
finds the best sequence of main and other blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What follows a tag's name: quotes hold a value only after an equals sign.
ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/>]){ATTRIBUTES}(?<=/)>"
    r"|<(script|style|noscript|template|svg)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that ends when the next of its kind starts.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())

TRAINING_PAGES = 200
PASSES = 200
STEP = 0.1
RIDGE = 1e-3


class Block(NamedTuple):
    """Text without markup, what surrounds it, and its share of link text.

    ``around`` has the tags and ``.names`` of all open elements, ``parent`` those of the
    innermost one, beginning with its tag.
    """

    text: str
    around: tuple[str, ...]
    parent: tuple[str, ...]
    links: float


def leaf_blocks(page: str, known: Container[str] | None = None) -> list[Block]:
    """Blocks of a page in order: white space collapsed, character references decoded.

    Elements may be nested to any depth. With ``known``, blocks list only those names around
    them, which bounds their size by the model's vocabulary.
    """
    blocks: list[Block] = []
    path: list[tuple[str, ...]] = []
    n_open: Counter[str] = Counter()  # open elements by tag
    n_around: Counter[str] = Counter()  # open elements by tag and name, for those in ``around``
    around: tuple[str, ...] | None = ()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked, in_link, around
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            if around is None:
                around = tuple(sorted(n_around))
            blocks.append(Block(text, around, path[-1] if path else (), min(1.0, linked / len(text))))
        parts.clear()
        linked, in_link = 0, False

    def enter(element: tuple[str, ...]) -> None:
        nonlocal around
        path.append(element)
        n_open[element[0]] += 1
        for name in element:
            if known is None or name in known:
                if name not in n_around:
                    around = None
                n_around[name] += 1

    def leave() -> None:
        nonlocal around
        element = path.pop()
        n_open[element[0]] -= 1
        for name in element:
            if name in n_around:
                n_around[name] -= 1
                if not n_around[name]:
                    del n_around[name]
                    around = None

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            parts.append(page[at : mark.start()])
            linked += in_link * (mark.start() - at)
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "a":
            in_link = not mark[2]
        elif tag == "br":
            parts.append(" ")
        elif tag and tag not in INLINE:
            close()
            if mark[2]:
                outside = n_open[tag] - 1
                while n_open[tag] > outside >= 0:
                    leave()
                continue
            if path and (path[-1][0] == "p" or path[-1][0] == tag in SELF_ENDING):
                leave()
            if tag not in VOID:
                names = " ".join("".join(n) for n in NAMES.findall(mark[4])).lower()
                enter((tag, *(f".{n}" for n in NAME_PART.findall(names))))
    parts.append(page[at:])
    close()
    return blocks


def block_features(block: Block) -> list[str]:
    """Features of a block's text and of the elements around it."""
    words = block.text.count(" ") + 1
    return [
        *(f"in {name}" for name in block.around),
        f"parent {block.parent[0] if block.parent else ''}",
        f"words {min(6, words.bit_length())}",
        f"links {round(block.links * 4)}",
        f"end {block.text[-1] if block.text[-1] in '.!?:,' else ''}",
        "bias",
    ]


class BlockField:
    """Weights of a chain with two labels: 0 other, 1 main text."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights = weights
        self.steps = steps  # score of going from one label to the next
        self.names = frozenset(f.removeprefix("in ") for f in weights if f.startswith("in "))

    def main_text(self, page: str) -> str:
        """Text of the blocks that the best label sequence marks as main, joined by spaces."""
        blocks = leaf_blocks(page, self.names)
        (a, b), (c, d) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for block in blocks:
            score = sum(self.weights.get(f, 0.0) for f in block_features(block))
            from_main = (main + c > other + a, main + d > other + b)
            other, main = max(other + a, main + c), max(other + b, main + d) + score
            back.append(from_main)
        label, kept = main > other, []
        for block, from_main in zip(reversed(blocks), reversed(back)):
            if label:
                kept.append(block.text)
            label = from_main[label]
        return " ".join(reversed(kept))


def fit_field(pages: list[tuple[list[Block], list[int]]]) -> BlockField:
    """Fit a field on labelled pages by maximum likelihood (gradients from forward-backward)."""
    pages = [p for p in pages if p[0]]
    names: dict[str, int] = {}
    where, which = [], []
    longest = max((len(blocks) for blocks, _ in pages), default=1)
    labels = np.full((len(pages), longest), -1)
    for i, (blocks, wanted) in enumerate(pages):
        labels[i, : len(blocks)] = wanted
        for j, block in enumerate(blocks):
            for feature in block_features(block):
                where.append(i * longest + j)
                which.append(names.setdefault(feature, len(names)))
    where, which = np.array(where, dtype=int), np.array(which, dtype=int)
    real, size = labels >= 0, len(names)
    pairs = real[:, 1:]
    seen = np.array([[((labels[:, :-1] == a) & (labels[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    theta, mean, spread = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, PASSES + 1):
        steps = theta[size:].reshape(2, 2)
        scores = np.zeros((*labels.shape, 2))
        scores[..., 1] = np.bincount(where, theta[which], minlength=labels.size).reshape(labels.shape)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            moved = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], moved, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(steps + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], moved, 0.0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        main = np.where(real, np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) - labels, 0.0)
        joint = ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        expected = np.where(pairs[..., None, None], np.exp(np.minimum(joint, 0.0)), 0.0).sum(axis=(0, 1))
        slope = np.concatenate([np.bincount(which, main.ravel()[where], minlength=size), (expected - seen).ravel()])
        slope = slope / max(1, real.sum()) + RIDGE * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return BlockField(dict(zip(names, theta[:size].tolist())), theta[size:].reshape(2, 2))


# Page layouts with labelled places: M is filled with main text, O with other text. They
# teach the field layouts that the sampled pages may lack.
LAYOUTS = (
    "<body><header>O</header><nav class=menu><ul><li>O<li>O</ul></nav><article><h1>M</h1><p>M<p>M</article><footer>O</footer>",
    "<body><nav><a>O</a></nav><main><article><h1>M</h1><p>M</p><p>M</p><div class=ad>O</div><p>M</p></article></main><aside class=sidebar><p>O</p></aside>",
    "<body><div class='cookie notice'><p>O</p></div><div class='content'><h1>M</h1><p>M</p><h2>M</h2><p>M</p></div><div class=sidebar><p>O</p><ul><li>O</ul></div>",
    "<body><div id=header>O</div><div class='post entry'><h1>M</h1><p>M</p><ul><li>M<li>M</ul><p>M</p></div><div id=comments class=comments><div class=comment><p>O</p></div><div class=comment><p>O</p></div></div><div id=footer>O</div>",
    "<body><article><h1>M</h1><p>M</p><blockquote>M</blockquote><p>M</p><section class=comments><h2>O</h2><p>O</p><p>O</p></section></article><footer><p>O</p></footer>",
    "<body><article><p>M</p><aside class=promo><p>O</p></aside><p>M</p><form class=newsletter><p>O</p><button>O</button></form><p>M</p><table><tr><td>M<td>M</table></article>",
    "<body><div role=banner>O</div><div role=alert class=notice>O</div><main><h1>M</h1><p>M</p><div>M</div><p>M</p></main><div class='related advert'><p>O</p></div><form><label>O</label></form>",
    "<head><title>O</title></head><body><section class='article text'><h2>M</h2><p>M</p><p>M</p></section><section class='reviews comments'><p>O</p></section><div class='ads banner'>O</div>",
    "<body><div id=top>O</div><div id=story><h1>M</h1><p>M</p><p>M</p></div><div id=disqus_thread><p>O</p><p>O</p></div>",
    "<body><div><h1>M</h1><p>M</p><p>M</p></div><ol class='replies responses'><li>O<li><p>O</p></ol>",
    "<body><h1>M</h1><p>M</p><p>M</p><div class='discussion thread'><h3>O</h3><p>O</p><p>O</p></div><div class='share social'>O</div>",
    "<body><ul class='navigation links'><li>O<li>O</ul><div><div><h2>M</h2><p>M</p><p>M</p></div></div><ul class='feedback replies'><li>O</ul>",
)
MAIN_MARK, OTHER_MARK = "\ue001", "\ue002"
SEMANTIC_MAIN = frozenset(("article", "main"))
SEMANTIC_OTHER = frozenset(("nav", "aside", "footer", "header", "form", "dialog"))


def semantic_labels(blocks: list[Block]) -> list[int]:
    """Labels by HTML's own meaning: inside an article or main element, outside side matter."""
    return [
        int(not SEMANTIC_MAIN.isdisjoint(b.around) and SEMANTIC_OTHER.isdisjoint(b.around) and len(b.parent) == 1) for b in blocks
    ]


def labelled_pages(pages: list[str]) -> list[tuple[list[Block], list[int]]]:
    """Training pages: those that mark their main text, and the layouts filled with their texts."""
    out, texts = [], []
    for page in pages:
        blocks = leaf_blocks(page)
        labels = semantic_labels(blocks)
        texts += [b.text.replace("<", " ") for b in blocks]
        if any(labels):
            out.append((blocks, labels))
    draw = np.random.default_rng(0)
    for layout in LAYOUTS * (len(pages) // len(LAYOUTS) + 1) if texts else ():
        filled = re.sub(r"\b([MO])\b(?=<|$)", lambda m: (MAIN_MARK if m[1] == "M" else OTHER_MARK) + html.escape(texts[draw.integers(len(texts))]), layout)
        blocks = leaf_blocks(filled)
        out.append(([b._replace(text=b.text[1:] or "-") for b in blocks], [int(b.text[0] == MAIN_MARK) for b in blocks]))
    return out


def fit_pages(pages: DataFrame, html_column: str = "html") -> BlockField:
    """Fit the field on about ``TRAINING_PAGES`` pages, chosen by a hash of their HTML."""
    rows = pages.select(F.col(html_column).alias("html")).dropna()
    share = min(1.0, TRAINING_PAGES / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return fit_field(labelled_pages([r["html"] for r in chosen.distinct().limit(2 * TRAINING_PAGES).collect()]))


def extract_text(pages: DataFrame, field: BlockField, html_column: str = "html") -> DataFrame:
    """``row`` (all columns of the page), its main ``text`` and ``n_chars`` for every row.

    Pages without main text, empty and NULL ones have an empty text. Pages of any length and
    depth are read whole. Repeated rows stay repeated; no rows give no rows.
    """

    @F.pandas_udf("string")
    def main_text(pages: pd.Series) -> pd.Series:
        return pd.Series([field.main_text(p) for p in pages], dtype=object)

    found = pages.select(F.struct("*").alias("row"), main_text(F.coalesce(html_column, F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
