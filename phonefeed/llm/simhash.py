"""Near-duplicate detection by SimHash fingerprints, compared exactly in tiles.

A text's fingerprint has 64 bits; each is set when more than half of the text's word
shingles have it set in their hash. Texts are linked when their fingerprints differ in at
most a few bits, and a group of near copies is a connected component of these links.

Every distinct fingerprint is compared with every other one that could be near. The
fingerprints are laid out in tiles by the population counts of their four 16-bit quarters.
Changing one bit changes one count by one, so two tiles whose counts differ by more than
the radius in sum hold no near pair and are never compared. The remaining tile pairs meet
in a join and are compared with numpy's exclusive-or and bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonefeed.llm.components import connected_components
from phonefeed.llm.storage import Workspace

HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2
# Most fingerprints of one tile that are kept in one row; a fuller tile is cut in parts.
TILE_ROWS = 2048
# Shingle hashes unpacked to bits at a time, which bounds memory for very long texts.
HASHES_AT_ONCE = 1 << 18
# Population counts are digits of a tile's number; counts run from 0 to 16, so a shift of
# up to 7 either way never turns one tile's number into another's.
DIGIT = 32
QUARTERS = 4


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer (0 without words)."""
    words = (text or "").encode().lower().split()  # on bytes: only A-Z, only ASCII white space
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].view(np.uint8)
        votes += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column; NULL counts as a text without words."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def _tile(bits: Column) -> Column:
    """Number of a fingerprint's tile: the population counts of its quarters as digits."""
    quarters = (F.shiftrightunsigned(bits, 16 * k).bitwiseAND(F.lit(0xFFFF)) for k in range(QUARTERS))
    return sum((F.bit_count(q) * F.lit(DIGIT**k) for k, q in enumerate(quarters)), F.lit(0)).cast("int")


def _tile_shifts(radius: int) -> list[int]:
    """Differences between the numbers of tiles that may hold near pairs, one per tile pair."""
    steps = range(-radius, radius + 1)
    near = (s for s in product(steps, repeat=QUARTERS) if sum(map(abs, s)) <= radius)
    return sorted(n for s in near if (n := sum(d * DIGIT**k for k, d in enumerate(s))) >= 0)


def _hang(ids_a: np.ndarray, ids_b: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace near pairs by links from each id to the smallest id it reaches through them.

    Keeps every connection with at most one link per id, however many pairs there are.
    """
    low_a, low_b = ids_a.copy(), ids_b.copy()
    while True:
        low = np.minimum(low_a[i], low_b[j])
        if (low == low_a[i]).all() and (low == low_b[j]).all():
            break
        np.minimum.at(low_a, i, low)
        np.minimum.at(low_b, j, low)
    ids, low = np.concatenate([ids_a, ids_b]), np.concatenate([low_a, low_b])
    return ids[ids != low], low[ids != low]


def near_links(a: np.ndarray, b: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of two tiles that differ in at most ``radius`` bits."""
    found = []
    for start in range(0, len(a), 256):
        near = np.bitwise_count(a[start : start + 256, None] ^ b[None, :]) <= radius
        i, j = np.nonzero(near)
        found.append((i + start, j))
    return _hang(ids_a, ids_b, np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))


def _compare(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in (batch.column(0), batch.column(1)):
                points = column.values
                sides.append((column.offsets.to_numpy(), points.field(0).to_numpy(), points.field(1).to_numpy()))
            (at_a, bits_a, ids_a), (at_b, bits_b, ids_b) = sides
            out = []
            for row in range(batch.num_rows):
                x, y = slice(at_a[row], at_a[row + 1]), slice(at_b[row], at_b[row + 1])
                out.append(near_links(bits_a[x], bits_b[y], ids_a[x], ids_b[y], radius))
            a = np.concatenate([o[0] for o in out]) if out else np.empty(0, dtype=np.int64)
            b = np.concatenate([o[1] for o in out]) if out else np.empty(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare


def fingerprint_links(points: DataFrame, radius: int, work: Workspace) -> DataFrame:
    """Links ``(a, b)`` that connect the ids of all fingerprints within ``radius`` bits.

    ``points`` has one row ``(bits, id)`` per distinct fingerprint. Near pairs inside one
    pair of tiles come out as links to their smallest id, so a dense group gives few rows.
    """
    points = points.where("id IS NOT NULL").withColumn("tile", _tile(F.col("bits")))
    # There are at most 17**4 tiles, so their sizes always fit a broadcast.
    sizes = work.store(points.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("parts")), "sizes")
    tiles = work.store(
        points.join(F.broadcast(sizes), "tile")
        .withColumn("part", F.pmod(F.xxhash64("bits"), F.col("parts")))
        .groupBy("tile", "part")
        .agg(F.collect_list(F.struct("bits", "id")).alias("points")),
        "tiles",
    )
    shifts = F.array(*[F.lit(s) for s in _tile_shifts(radius)])
    near = tiles.select(F.col("part").alias("own_part"), F.col("points").alias("own"), F.col("tile").alias("own_tile"), F.explode(shifts).alias("shift"))
    near = near.withColumn("tile", F.col("own_tile") + F.col("shift")).join(F.broadcast(sizes), "tile")
    # One row per pair of parts, so that the work of a full tile is spread over many tasks.
    near = near.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("shift > 0 OR own_part <= part")
    pairs = near.join(tiles, ["tile", "part"]).select("own", "points")
    return pairs.mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """``(<id>, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between fingerprints that
    differ in at most ``radius`` bits, the row's own id included. Texts without words (NULL,
    empty, white space) have fingerprint zero and are linked like any other. Repeated rows
    stay repeated. Rows with a NULL id keep their fingerprint; their component is that of
    equal fingerprints with an id, else NULL. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    prints = work.store(
        docs.select(F.col(id_column).cast("long").alias("id"), fingerprint(F.col(text_column), shingle_words).alias("bits")),
        "fingerprints",
    )
    points = work.store(prints.groupBy("bits").agg(F.min("id").alias("id")), "distinct")
    links = fingerprint_links(points, radius, work)
    groups = connected_components(links, "a", "b", work)
    named = work.store(
        points.join(groups, points["id"] == groups["node"], "left").select(
            "bits", F.coalesce("component", "id").alias("component_id")
        ),
        "components",
    )
    return prints.join(named, "bits").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of near copies.

    Rows that share this id all stay, and so do rows with a NULL id.
    """
    groups = near_duplicates(docs, id_column, text_column)
    copies = groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(copies, id_column, "left_anti").select(*docs.columns)
