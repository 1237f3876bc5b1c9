"""Reading a table from a relational database over JDBC in parallel.

The table is read in ``num_partitions`` slices of the id range, each slice a
separate query, and cast to the declared schema. Every row is read exactly
once whatever the slicing: Spark's range predicates leave no gaps, and the
first and last slices are open-ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .tables import _conform


def id_bounds(spark: SparkSession, url: str, table: str, column: str,
              properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest ``column`` value, read with one small query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties or {}).collect()[0]
    return int(row[0] or 0), int(row[1] or 0)


def jdbc_ingest(spark: SparkSession, url: str, table: str = "rentals", name: str = "rentals",
                column: str | None = None, num_partitions: int = 8,
                properties: dict | None = None) -> DataFrame:
    """Read ``table`` into the declared schema of stored table ``name``,
    sliced by its id column into ``num_partitions`` parallel reads."""
    column = column or schemas.PRIMARY_KEY[name]
    lo, hi = id_bounds(spark, url, table, column, properties)
    df = spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=max(hi, lo + 1),
                         numPartitions=num_partitions, properties=properties or {})
    df = df.toDF(*[c.lower() for c in df.columns])
    return _conform(df, schemas.ALL[name]).withColumn(column, F.col(column).cast("bigint"))
