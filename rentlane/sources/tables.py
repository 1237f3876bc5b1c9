"""Typed scans of the stored tables and the request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root`` (one Parquet dataset each)."""
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def _conform(df: DataFrame, schema) -> DataFrame:
    """Project to the declared columns and types, filling absent ones null."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def scan_table(spark: SparkSession, root: str, name: str,
               optional: tuple[str, ...] = ("created_at",)) -> DataFrame:
    """Every row of a stored table, in its declared schema and column order.

    Columns are read by name and cast to the declared types. A column listed
    in ``optional`` that the file lacks is left out rather than invented, so
    callers can tell "no such column" from "all null" (customer sign-up time
    is such a column).
    """
    schema = schemas.ALL[name]
    df = spark.read.parquet(table_path(root, name))
    present = set(df.columns)
    fields = [f for f in schema.fields
              if f.name in present or f.name not in optional]
    from pyspark.sql import types as T
    return _conform(df, T.StructType(fields))


def read_requests(spark: SparkSession, root: str, name: str,
                  action: str | None = None) -> DataFrame:
    """A request log with resent copies removed, optionally of one action.

    Copies share their request_id and are equal, so one row per request_id is
    kept. The action filter is an exact match and is pushed to the scan.
    """
    df = scan_table(spark, root, name)
    if action is not None:
        df = df.filter(F.col("action") == action)
    return df.dropDuplicates(["request_id"])
