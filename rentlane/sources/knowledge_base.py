"""Reading an FAQ file: JSON Lines, or a JSON array of {question, answer} objects.

An entry's id is its 0-based position in the array. Entries missing a
question or an answer are dropped without reusing their positions. A
missing file, malformed JSON or a top-level value that is not an array
gives no rows rather than failing the job.

A single JSON array cannot be split, so the file is parsed by one task; FAQ
files are small. A large question bank belongs in JSON Lines with its own
id field, which ``load_knowledge_base_lines`` reads in parallel.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

ITEMS = "array<struct<question:string,answer:string>>"


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.KNOWLEDGE_BASE)


def load_knowledge_base(spark: SparkSession, path: str) -> DataFrame:
    """Numbered FAQ entries (kb_id, question, answer) from a JSON array file."""
    try:
        raw = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return _empty(spark)
    is_array = F.json_array_length("value").isNotNull()
    items = raw.select(F.when(is_array, F.from_json("value", ITEMS)).alias("items"))
    entries = items.select(F.posexplode("items").alias("kb_id", "e"))
    return (entries.filter(F.col("e.question").isNotNull() & F.col("e.answer").isNotNull())
            .select(F.col("kb_id").cast("bigint"), F.col("e.question").alias("question"),
                    F.col("e.answer").alias("answer")))


def load_knowledge_base_lines(spark: SparkSession, path: str) -> DataFrame:
    """FAQ entries from JSON Lines with kb_id, question and answer fields."""
    try:
        entries = spark.read.schema(schemas.KNOWLEDGE_BASE).json(path)
    except AnalysisException:
        return _empty(spark)
    return entries.filter(F.col("question").isNotNull() & F.col("answer").isNotNull())
