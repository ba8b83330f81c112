"""The training-corpus pipeline: filter, de-duplicate, decontaminate and pack documents.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame; its result is stored as Parquet and read back as the next stage's ``docs``. All
but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phonefeed.llm import decontaminate, language, packing, quality, queries, simhash
from phonefeed.llm.storage import Workspace
from phonefeed.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality filter keeps."""
    return quality.keep_good(docs, queries.quality_model(spark, docs, data_dir))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is identified."""
    return language.keep_identified(docs, queries.language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of the documents in packed training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the last one's result."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
