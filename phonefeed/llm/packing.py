"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are cut into pieces no longer than the longest sequence. Pieces are packed from
long to short: each goes to the open sequence with the least room that still takes it. When
none does, a new sequence is opened at the length with the least cost per token it can be
expected to hold, given the shorter pieces still to come. At the end every sequence shrinks
to the shortest permitted length that holds its contents.

Packing runs in groups of bounded size, dealt by a hash of the id, so no task or group grows
with the corpus or with one source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonefeed.llm.storage import Workspace
from phonefeed.llm.tokens import rank_encoding, rank_path

LENGTHS = (512, 1024, 2048, 4096, 8192)
# Cost of a sequence: its length plus a fixed share per sequence, plus attention, which
# grows with the square of the length.
FIXED_COST = 64
ATTENTION_COST = 1 / 65_536
GROUP_PIECES = 20_000


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence of ``length`` tokens."""
    return length + FIXED_COST + length * length * ATTENTION_COST


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, and the length of every sequence.

    ``sizes`` are positive and at most the greatest of ``lengths``.
    """
    lengths = tuple(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    to_come = int(sizes.sum())
    bins, offsets = np.empty(len(sizes), dtype=np.int64), np.empty(len(sizes), dtype=np.int64)
    used: list[int] = []
    capacity: list[int] = []
    by_room: dict[int, list[int]] = {}  # open sequences by the room left in them
    rooms = 0  # bit r is set when some sequence has room r
    for piece in order:
        size = int(sizes[piece])
        to_come -= size
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min(
                (x for x in lengths if x >= size),
                key=lambda x: sequence_cost(x) / min(x, size + to_come),
            )
            number = len(used)
            used.append(0)
            capacity.append(room)
        bins[piece], offsets[piece] = number, used[number]
        used[number] += size
        if room > size:
            by_room.setdefault(room - size, []).append(number)
            rooms |= 1 << (room - size)
    shrunk = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.empty(0, dtype=np.int64)
    return bins, offsets, shrunk


def count_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path: str | None = None) -> DataFrame:
    """``(id, n_tokens)`` of every row, with one token more for the end of the text."""
    path = rank_path(path)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = rank_encoding(path).encode_ordinary
        return pd.Series([len(encode(text)) + 1 for text in texts], dtype="int64")

    return docs.select(F.col(id_column).alias("id"), count(F.coalesce(text_column, F.lit(""))).alias("n_tokens"))


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lengths: tuple[int, ...] = LENGTHS,
    tokenizer: str | None = None,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    ``piece`` counts a document's pieces, which start at token ``start`` and hold
    ``n_tokens``; all but the last have the greatest permitted length. ``sequence`` is
    unique over the table, ``sequence_offset`` the piece's place in it and
    ``sequence_length`` its final length. No token is dropped: an empty or NULL text still
    has its end-of-text token. Repeated rows and rows with a NULL id are packed like others.
    """
    longest = max(lengths)
    work = Workspace(docs.sparkSession, "packing")
    sizes = work.store(count_tokens(docs, id_column, text_column, tokenizer), "sizes")
    starts = F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(longest).cast("long"))
    pieces = sizes.select("id", "n_tokens", F.posexplode(starts).alias("piece", "start")).select(
        "id", "piece", "start", F.least(F.col("n_tokens") - F.col("start"), F.lit(longest)).alias("n_tokens")
    )
    total = sizes.agg(F.sum(F.ceil(F.col("n_tokens") / longest))).first()[0] or 0
    groups = total // GROUP_PIECES + 1

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "piece"], ignore_index=True)
        bins, offsets, shrunk = pack(rows["n_tokens"].to_numpy(), lengths)
        rows["sequence"] = rows.pop("bucket") + bins * groups
        return rows.assign(sequence_offset=offsets, sequence_length=shrunk[bins])

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, n_tokens long, sequence long, sequence_offset long, sequence_length long"
    return (
        pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
        .groupBy("bucket")
        .applyInPandas(pack_group, schema)
        .withColumnRenamed("id", id_column)
    )
