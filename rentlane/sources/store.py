"""Writing tables: a new root per run, never over an input.

Parquet tables cannot be updated in place, so every job that changes a
table writes the whole new table under a fresh root. Readers switch to the
new root only once its manifest exists, which is written last.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .tables import _conform, table_path

MANIFEST = "_tables.json"


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as table ``name`` under ``root``; fails if it exists."""
    path = table_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_typed(df: DataFrame, root: str, name: str) -> str:
    """Write a stored table in its declared schema and column order."""
    return write_table(_conform(df, schemas.ALL[name]), root, name)


def write_manifest(spark: SparkSession, root: str, counts: dict[str, int]) -> None:
    """Record the finished tables and their row counts; written last."""
    rows = [(name, int(n)) for name, n in counts.items()]
    (spark.createDataFrame(rows, "table_name string, row_count bigint")
     .coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/{MANIFEST}"))


def finish(spark: SparkSession, root: str, names: list[str]) -> None:
    """Declare a root finished once all of its tables are written; row counts
    come from the files' metadata."""
    write_manifest(spark, root, {name: read_files(spark, root, name).count() for name in names})


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of a finished root: table_name, row_count."""
    return spark.read.schema("table_name string, row_count bigint") \
        .json(f"{root.rstrip('/')}/{MANIFEST}")


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Persist the seven stored tables under a new ``root``.

    Supplied tables are written row for row in their declared schema;
    absent ones are created empty. Row counts come from the written files'
    metadata. Returns the manifest (table_name, row_count).
    """
    counts = {}
    for name, schema in schemas.STORED.items():
        df = tables.get(name)
        if df is None:
            df = spark.createDataFrame([], schema)
        path = write_typed(df, root, name)
        counts[name] = spark.read.parquet(path).count()
    write_manifest(spark, root, counts)
    return read_manifest(spark, root)


def read_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The files of a table under a root that may not be finished yet."""
    return spark.read.parquet(table_path(root, name))


def read_back(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of a finished root; a root without a manifest, or one that
    does not list the table, is refused."""
    try:
        listed = not read_manifest(spark, root).filter(F.col("table_name") == name).isEmpty()
    except AnalysisException:
        listed = False
    if not listed:
        raise ValueError(f"{root} holds no finished table {name}")
    return read_files(spark, root, name)
