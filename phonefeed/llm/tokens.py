"""Byte-level BPE token ids, with every distinct piece of text encoded once per worker.

The tokenizer never joins text across a single space between two words: the space belongs
to the word after it. Texts are therefore cut at such spaces, and the ids of each piece are
remembered. Pieces are split into words here and merged by the tokenizer's model, which
skips the library's bookkeeping of offsets; pieces with characters whose class may differ
between Unicode versions go through the whole tokenizer.
"""

from __future__ import annotations

import base64
import codecs
import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import BPE

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT = 0
# Pieces, and words in them, whose ids a Python worker remembers; a full store is emptied.
REMEMBERED = 700_000
# Longer pieces and words rarely repeat and are not remembered.
REMEMBERED_LENGTH = 100
ID_TYPE = np.dtype("<u4")

# How both forms of the vocabulary split text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Below this character (Latin, Greek, Cyrillic) all Unicode versions in use agree on classes.
SETTLED_CLASSES = "\u0530"


def settled_words() -> re.Pattern:
    """``SPLIT_PATTERN`` for text below ``SETTLED_CLASSES``, with each class written out.

    The standard library matches written-out classes several times faster than ``regex``
    matches properties.
    """
    settled = "".join(map(chr, range(ord(SETTLED_CLASSES))))
    space, letter, number = (re.escape("".join(regex.findall(c, settled))) for c in (r"\s", r"\p{L}", r"\p{N}"))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


WORDS = settled_words()


def byte_letters() -> str:
    """The printable characters that stand for the bytes 0 to 255 in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in plain]
    return "".join(chr(byte if byte in plain else 0x100 + hidden.index(byte)) for byte in range(256))


class WordIds(dict):
    """Ids of words as the tokenizer splits them, as little-endian 32-bit bytes, merged on first use."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        # Words are remembered here, so the model's own store would only cost time.
        model = json.loads(tokenizer.to_str())["model"]
        self.merge = BPE(model["vocab"], [tuple(pair) for pair in model["merges"]], cache_capacity=0).tokenize
        self.letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        letters, _ = codecs.charmap_decode(word.encode(), "strict", self.letters)
        ids = array("I", [token.id for token in self.merge(letters)]).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids


class PieceIds(dict):
    """Ids of pieces that follow a space, as little-endian 32-bit bytes, encoded on first use.

    A piece that is empty or starts with white space belongs to a longer run of white space
    and has no ids of its own: looking it up raises ``KeyError``.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.words = WordIds(tokenizer)

    def encode(self, text: str) -> bytes:
        """Ids of a text that stands alone."""
        if text and max(text) >= SETTLED_CLASSES:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise KeyError(piece)
        ids = self.encode(" " + piece)
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = ids
        return ids

    def forget(self) -> None:
        """Empty the stores that have grown full."""
        for store in (self, self.words):
            if len(store) > REMEMBERED:
                store.clear()


class TextEncoder:
    """Encodes texts to the ids of one tokenizer file, as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        self.pieces = PieceIds(self.tokenizer)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, one text at a time."""
        for text in texts:
            self.pieces.forget()
            try:
                yield self._join(text.split(" "))
            except KeyError:  # a longer run of white space must stay in one piece
                yield self._join(SINGLE_SPACE.split(text))

    def _join(self, pieces: list[str]) -> bytes:
        return b"".join([self.pieces.encode(pieces[0]), *map(self.pieces.__getitem__, pieces[1:])])


@functools.cache
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path)


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


# The same vocabulary as a rank file, whose encoder is several times faster but gives no
# tokenizer-file ids; it serves to count tokens.
RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_path(path: str | None = None) -> str:
    """``path``, or the byte-level rank file in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@functools.cache
def rank_encoding(path: str) -> tiktoken.Encoding:
    """The worker's encoding for a rank file; special tokens are ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
