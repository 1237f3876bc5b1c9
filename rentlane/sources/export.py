"""Exporting listings as JSON objects, one per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the customer listing; the password digest is never exported.
CUSTOMER_EXPORT = ["customer_id", "first_name", "last_name", "email", "phone", "address"]


def export_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON Lines under ``path``, keeping null fields as
    ``null`` so every object has every key. Fails if ``path`` exists."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def read_exported(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The exported objects as (key, json) rows, read back from the files."""
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", f"$.{key}").cast("bigint").alias(key),
                       F.col("value").alias("json"))
