"""Token files: ids ranked by frequency, in a byte-aligned variable-length code.

Frequent ids get small ranks, and a rank takes one to four bytes. The lengths of four ranks
share one control byte, kept apart from the data bytes, so a decoder looks up all lengths in
a table and gathers the bytes with numpy, without a loop over ids.

A set of token files is a folder with two Parquet tables, so that writing them survives lost
executors and works on every file system Spark knows: ``ranks`` (rank, id) and ``texts``,
one row per document in ascending id order with its shard, control bytes and data bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phonefeed.llm.tokens import END_OF_TEXT, ID_TYPE, encoder, tokenizer_path

VOCABULARY_LIMIT = 1 << 16  # ids of the temporary table are stored in two bytes
SHARD_TEXTS = 50_000
# For every control byte, the bytes that each of its four ranks takes.
LENGTHS = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], dtype=np.int64)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks below 2**32."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    padded[: len(ranks)] = extra
    control = padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)
    taken = np.arange(4) <= extra[:, None]
    return control.sum(axis=1, dtype=np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[taken].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks behind ``encode_ranks``."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), dtype=np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4").reshape(-1)


def write_token_files(
    docs: DataFrame,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer: str | None = None,
) -> None:
    """Encode every text, end it with id 0, and write a new set of token files to ``folder``.

    NULL texts count as empty and hold only the end id. Repeated rows are all written; rows
    with a NULL id come first.
    """
    spark, path = docs.sparkSession, tokenizer_path(tokenizer)

    @F.pandas_udf("binary")
    def to_ids(texts: pd.Series) -> pd.Series:
        end = np.array([END_OF_TEXT], dtype=ID_TYPE).tobytes()
        return pd.Series([np.frombuffer(ids + end, dtype=ID_TYPE).astype("<u2").tobytes() for ids in encoder(path).encode(texts.tolist())])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(VOCABULARY_LIMIT, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                totals += np.bincount(np.frombuffer(ids, dtype="<u2"), minlength=VOCABULARY_LIMIT) if len(ids) > 100_000 else 0
            short = b"".join(ids for ids in batch["ids"] if len(ids) <= 100_000)
            totals += np.bincount(np.frombuffer(short, dtype="<u2"), minlength=VOCABULARY_LIMIT)
        seen = np.nonzero(totals)[0]
        yield pd.DataFrame({"id": seen, "n": totals[seen]})

    ids = docs.select(F.col(id_column).alias("doc"), to_ids(F.coalesce(text_column, F.lit(""))).alias("ids"))
    ids.write.option("compression", "zstd").parquet(f"{folder}/ids")
    ids = spark.read.schema(ids.schema).parquet(f"{folder}/ids")
    # The vocabulary is bounded, so its ranks fit the driver and every task.
    counts = ids.mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    order = counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(dtype=np.int64)
    ranks = pd.DataFrame({"rank": np.arange(len(order)), "id": order})
    spark.createDataFrame(ranks, "rank long, id long").write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(VOCABULARY_LIMIT, dtype=np.uint32)
    rank_of[order] = np.arange(len(order))

    @F.pandas_udf("control binary, data binary, n_tokens long")
    def code(texts: pd.Series) -> pd.DataFrame:
        coded = [(*encode_ranks(rank_of[found]), len(found)) for found in (np.frombuffer(x, dtype="<u2") for x in texts)]
        return pd.DataFrame(coded, columns=["control", "data", "n_tokens"])

    shards = ids.count() // SHARD_TEXTS + 1
    (
        ids.repartitionByRange(shards, "doc")
        .sortWithinPartitions("doc")
        .select(F.spark_partition_id().alias("shard"), "doc", code("ids").alias("code"))
        .select("shard", "doc", "code.*")
        .write.option("compression", "zstd")
        .parquet(f"{folder}/texts")
    )


def read_token_files(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """``(<id>, start, n_tokens, ids_crc32)`` of every document, decoded from its files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of
    its ids as little-endian unsigned 32-bit integers.
    """
    order = spark.read.parquet(f"{folder}/ranks").toPandas()
    id_of = np.zeros(len(order), dtype=ID_TYPE)
    id_of[order["rank"]] = order["id"]

    @F.pandas_udf("long")
    def checksum(control: pd.Series, data: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(id_of[decode_ranks(c, d, k)].tobytes()) for c, d, k in zip(control, data, n)], dtype="int64")

    texts = spark.read.parquet(f"{folder}/texts")
    # One row per shard: the ids in all shards before it.
    sizes = texts.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    decoded = texts.select("shard", "doc", "n_tokens", checksum("control", "data", "n_tokens").alias("ids_crc32"))
    running = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("doc", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1))
    return (
        decoded.withColumn("inside", F.coalesce(running, F.lit(0)))
        .join(F.broadcast(sizes), "shard")
        .select(F.col("doc").alias(id_column), (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )
