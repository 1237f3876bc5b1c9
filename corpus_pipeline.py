"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and returns the same columns, but
for the last, which says where the pieces of each document lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlane.llm import contamination, exact, packing, simhash, toxicity
from rentlane.llm.common import NO_ID, id_and_text, row_hash, stored

#: Name a row while a stage decides: its id, never missing, and a hash of id and text.
ID, ROW = "_pipeline_id", "_pipeline_row"


def _keyed(docs: DataFrame) -> DataFrame:
    return (docs.withColumn(ID, F.coalesce("doc_id", F.lit(NO_ID)))
            .withColumn(ROW, row_hash(F.col(ID), F.coalesce("text", F.lit("")))))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of 0.7 or more."""
    model = toxicity.fit(id_and_text(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.scorer(model)("text") < 0.7)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each set of documents that are equal but for white space."""
    dropped = exact.duplicate_groups(docs).where(~F.col("kept")).select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias(ID), F.col("row_id").alias(ROW))
    return _keyed(docs).join(dropped, [ID, ROW], "left_anti").dropDuplicates([ID, ROW]).drop(ID, ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows = _keyed(docs)
    groups = simhash.near_duplicates(rows, shingle_words=3, max_bits=2, id_col=ROW)
    order = rows.select(F.col(ROW).alias("doc_id"), F.col(ID).alias("place"))
    first = groups.join(order, "doc_id").groupBy("component_id").agg(F.min(F.struct("place", "doc_id")).alias("first"))
    return rows.join(first.select(F.col("first.doc_id").alias(ROW)), ROW, "left_semi").drop(ID, ROW)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    rows = _keyed(docs)
    leaks = contamination.find_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW)
    return rows.join(leaks.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").drop(ID, ROW)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each stage's result
    is written to the shared work folder before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
