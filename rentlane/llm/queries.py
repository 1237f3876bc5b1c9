"""The corpus operators applied to tables stored as ``root/NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import (alignment, contamination, exact, likelihood, lines, packing, phrases, quality, simhash, substrings,
               toxicity, urls)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 50-byte strings seen in earlier ones."""
    return substrings.drop_repeated_substrings(_table(spark, root, "documents")).drop("kept")


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without lines that ten or more have."""
    return lines.drop_shared_lines(_table(spark, root, "documents")).drop("kept_text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in training sequences of 2,048 tokens."""
    return packing.pack(_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def repeated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 35-word runs that occur again."""
    return phrases.drop_repeated_phrases(_table(spark, root, "documents")).drop("kept_text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each set that is equal but for white space."""
    return exact.duplicate_groups(_table(spark, root, "documents")).drop("row_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return contamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block each page, by rules and else by its address."""
    return urls.judge(_table(spark, root, "pages"), block=["net/", "example.com/de/"],
                      allow=["example.net/en/", "org/fr/"], labelled=urls.labelled_urls(spark))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality.quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens of each document overlap."""
    return alignment.align(_table(spark, root, "documents"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a language model of the others."""
    return likelihood.score_texts(_table(spark, root, "documents"))
