"""Ready-to-run jobs of this package over a folder of source tables.

Each takes ``(spark, data_dir)``, reads whole tables and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phonefeed.llm import (
    alignment,
    decontaminate,
    html_text,
    importance,
    language,
    packing,
    quality,
    simhash,
    substrings,
    toxicity,
    urls,
)
from phonefeed.llm import token_files as token_store
from phonefeed.session import run_dir
from phonefeed.sources.tables import read_table


def held_out(id_column: str = "doc_id") -> Column:
    """True for the third of the documents that no model is fitted on."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(3)) == 1


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """N-gram weights of ``docs``, with the texts labelled good as the trusted target."""
    return quality.fit_ratio(docs, read_table(spark, data_dir, "labels").where("quality = 1"))


def language_model(docs: DataFrame) -> language.PieceModel:
    """Piece model fitted on the documents that are not held out."""
    return language.fit_languages(docs.where(~held_out()))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or re-parameterised."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text figures and whether the quality filter keeps it."""
    docs = read_table(spark, data_dir, "documents")
    judged = quality.judge_quality(docs, quality_model(spark, docs, data_dir))
    return judged.select("row.doc_id", *quality.FIGURES, "base_failed", "kept", "ratio")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its predicted language."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify_language(docs, language_model(docs))
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the packed training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, matching rule and verdict."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token files and return what they hold of each document."""
    folder = run_dir(spark, "token-files")
    token_store.write_token_files(read_table(spark, data_dir, "documents"), folder)
    return token_store.read_token_files(spark, folder)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score, learned from labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its main text."""
    pages = read_table(spark, data_dir, "pages")
    found = html_text.extract_text(pages, html_text.fit_pages(pages))
    return found.select("row.page_id", "row.url", "text", "n_chars")


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words left after passages of earlier documents are removed."""
    found = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its alignment between the byte-level and the piece tokenizer."""
    return alignment.align_tokenizers(read_table(spark, data_dir, "documents"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts and its rank in the drawn tenth."""
    drawn = importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
