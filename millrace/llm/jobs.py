"""Runnable jobs over a folder of corpus tables: (spark, source_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    binary_records,
    decontamination,
    language_id,
    lexical_search,
    line_dedup,
    near_dedup,
    ngram_quality,
    packing,
    page_text,
    rule_ensemble,
    vector_search,
)
from millrace.sources.shop import read_source


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as binary token records and return what the files hold, per document."""
    files = binary_records.write_records(read_source(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return binary_records.read_index(spark, files).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines that three or more documents share; per document, how many went and a digest of the rest."""
    return line_dedup.line_digests(read_source(spark, source_dir, "documents"))


def statistics_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with rules over text statistics, learnt from the labelled ones."""
    return rule_ensemble.quality_scores(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))


def ngram_quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge all documents by fixed limits on repetition and a calibrated n-gram classifier."""
    return ngram_quality.quality_verdicts(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify the language of all documents."""
    return language_id.document_languages(read_source(spark, source_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find benchmark items in all documents, edited copies included."""
    return decontamination.benchmark_matches(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of all web pages."""
    return page_text.extract_text(read_source(spark, source_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents whose sets of three-word shingles are similar to 85 percent or more."""
    return near_dedup.near_duplicates(read_source(spark, source_dir, "documents"), words=3, percent=85)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack_documents(read_source(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def benchmark_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item by the terms they share."""
    return lexical_search.best_documents(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner products."""
    return vector_search.nearest_vectors(read_source(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
