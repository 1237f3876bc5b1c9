"""Data-quality jobs over the stored tables and the request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality, raw, signins
from ..session import new_work_dir
from ..sources.store import finish, read_back, write_table, write_typed
from ..sources.tables import read_requests, scan_table

CHECKED_TABLES = ["cars", "customers", "rentals", "payments", "customer_points",
                  "reward_history"]


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: scan_table(spark, root, name) for name in CHECKED_TABLES}


def conform_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Check the six stored tables against their declared constraints.

    Clean rows are written as typed tables under ``out_root``/clean and the
    violating rows, with their codes, under ``out_root``/quarantine. Returns
    one row per violating stored row (table_name, row_id, violations).
    """
    out_root = out_root or new_work_dir(spark, "conform")
    for name, df in _tables(spark, root).items():
        checked = quality.constraint_violations(df, name)
        write_typed(checked.filter(F.size("violations") == 0).drop("violations"),
                    f"{out_root}/clean", name)
        write_table(checked.filter(F.size("violations") > 0), f"{out_root}/quarantine", name)
    for part in ("clean", "quarantine"):
        finish(spark, f"{out_root}/{part}", list(CHECKED_TABLES))
    parts = []
    for name in CHECKED_TABLES:
        q = read_back(spark, f"{out_root}/quarantine", name)
        parts.append(q.select(F.lit(name).alias("table_name"),
                              F.col(q.columns[0]).cast("bigint").alias("row_id"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_raw_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load car and booking requests as rows of cars and rentals.

    Rows that fit the declared types are written under ``out_root``/typed, with
    their request_id; rows with bad values go as they came, with a list of
    those values, under ``out_root``/quarantine. Returns one row per bad value
    (table_name, row_id, column_name, value).
    """
    out_root = out_root or new_work_dir(spark, "raw-tables")
    sources = {"cars": read_requests(spark, root, "car_requests").where(F.col("action").isin("add", "update")),
               "rentals": read_requests(spark, root, "rental_requests", "book")}
    parts = []
    for name, rows in sources.items():
        loaded = raw.load_raw(rows, name, "request_id")
        write_table(loaded.where(F.size("bad") == 0).select("typed.*", "request_id"), f"{out_root}/typed", name)
        write_table(loaded.where(F.size("bad") > 0).select("raw.*", "bad"), f"{out_root}/quarantine", name)
    for part in ("typed", "quarantine"):
        finish(spark, f"{out_root}/{part}", list(sources))
    for name in sources:
        parts.append(read_back(spark, f"{out_root}/quarantine", name)
                     .select(F.lit(name).alias("table_name"), F.col("request_id").alias("row_id"), F.explode("bad").alias("bad"))
                     .select("table_name", "row_id", "bad.column_name", "bad.value"))
    return parts[0].unionByName(parts[1])


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(_tables(spark, root))


def validate_customers(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_customers(read_requests(spark, root, "customer_requests"))


def validate_cars(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_cars(read_requests(spark, root, "car_requests"))


def validate_bookings(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_bookings(read_requests(spark, root, "rental_requests", "book"))


def validate_payments(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_payments(read_requests(spark, root, "rental_requests", "book"))


def match_credentials(spark: SparkSession, root: str) -> DataFrame:
    return signins.match_credentials(scan_table(spark, root, "signin_attempts"),
                                     scan_table(spark, root, "customers"))


def failed_signins(spark: SparkSession, root: str) -> DataFrame:
    return signins.failed_signins(scan_table(spark, root, "signin_attempts"),
                                  scan_table(spark, root, "customers"))
