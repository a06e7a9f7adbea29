"""Each operator on the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.llm import (
    alignment,
    fingerprints,
    language,
    language_model,
    line_runs,
    mixing,
    nearest,
    repeats,
    secret_scan,
    sentencepieces,
    simhash,
    token_counts,
)


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


def nearest_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The 20 vectors of largest inner product for every 20th vector."""
    return nearest.nearest_neighbours(read(spark, location, "embeddings"))


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Winnowed fingerprints, and their likeness to an edited copy and the next document."""
    return fingerprints.document_fingerprints(read(spark, location, "documents"))


def language_predictions(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    return language.language_predictions(read(spark, location, "documents"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits or fewer."""
    return simhash.near_duplicates(read(spark, location, "documents"))


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Length and digests of every document's SentencePiece ids and decoded text."""
    return sentencepieces.encoded_digests(read(spark, location, "documents"), sentencepieces.read_model())


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Words that a mix of sources by weight takes from every document."""
    return mixing.mixture(read(spark, location, "documents"))


def secrets(spark: SparkSession, location: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.scan_secrets(read(spark, location, "documents"))


def token_totals(spark: SparkSession, location: str) -> DataFrame:
    """Exact token totals for every context limit."""
    lengths = token_counts.encoded_lengths(read(spark, location, "documents"), sentencepieces.read_model())
    return token_counts.length_histogram(lengths)


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Documents without later copies of runs of lines with 50 words or more."""
    return line_runs.deduplicate_lines(read(spark, location, "documents"))


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Probability of every document under models learned from six of seven folds."""
    return language_model.score_documents(read(spark, location, "documents"))


def token_alignment(spark: SparkSession, location: str) -> DataFrame:
    """How two tokenizers' tokens align in every document, and how usual its links are."""
    return alignment.alignment_scores(read(spark, location, "documents"), alignment.read_tokenizers())


def repeated_bytes(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without byte strings of 200 or more that repeat anywhere."""
    return repeats.removal_digests(read(spark, location, "documents"))
