"""Retrieval jobs over the FAQ, the chat log and stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import retrieval, topics
from ..sources.tables import scan_table


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"),
                                                        F.col("embedding").alias("v"))


def nearest_neighbor(spark: SparkSession, root: str, corpus_below: int = 45) -> DataFrame:
    """Exact search: vectors with id below ``corpus_below`` are the corpus,
    all others are queries."""
    e = _embeddings(spark, root)
    return retrieval.nearest_neighbor(e.filter(F.col("id") >= corpus_below),
                                      e.filter(F.col("id") < corpus_below))


def approx_nearest_neighbor(spark: SparkSession, root: str, every: int = 10) -> DataFrame:
    """Approximate search: every ``every``-th vector id is a query, the rest
    the corpus; null vectors take no part."""
    e = _embeddings(spark, root).filter(F.col("v").isNotNull())
    is_query = F.pmod(F.col("id"), F.lit(every)) == 0
    return retrieval.approx_nearest_neighbor(e.filter(is_query), e.filter(~is_query))


def embed_texts(spark: SparkSession, root: str, dim: int = 256) -> DataFrame:
    """One encoder for FAQ questions and chat messages: source, id, text and
    the unit vector (null for a text without words)."""
    kb = scan_table(spark, root, "knowledge_base").select(
        F.lit("knowledge_base").alias("source"), F.col("kb_id").alias("id"),
        F.col("question").alias("text"))
    msgs = scan_table(spark, root, "chat_messages").select(
        F.lit("chat_messages").alias("source"), F.col("message_id").alias("id"),
        F.col("message").alias("text"))
    return retrieval.embed_texts(kb.unionByName(msgs), "text", dim)


def answer_messages(spark: SparkSession, root: str) -> DataFrame:
    """Reply to every chat message from the FAQ."""
    return retrieval.answer_messages(scan_table(spark, root, "chat_messages"),
                                     scan_table(spark, root, "knowledge_base"))


def faq_gaps(spark: SparkSession, root: str) -> DataFrame:
    """What customers ask that the FAQ has no answer to, by topic."""
    return topics.unanswered_topics(scan_table(spark, root, "chat_messages"),
                                    scan_table(spark, root, "knowledge_base"))
