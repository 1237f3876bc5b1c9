"""Source and sink jobs: persisting the stored tables, exporting listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.reports import statistics_report as _statistics
from ..session import new_work_dir
from ..sources.export import CUSTOMER_EXPORT, export_json as _export, read_exported
from ..sources.store import write_tables
from ..sources.tables import scan_table

SUPPLIED = ["cars", "customers", "rentals", "payments", "customer_points", "reward_history"]


def seed_store(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Persist the stored tables under a new root, creating the absent admin
    table empty; returns table_name and row_count per written table."""
    out_root = out_root or new_work_dir(spark, "store")
    tables = {name: scan_table(spark, root, name) for name in SUPPLIED}
    return write_tables(spark, tables, out_root)


def export_json(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Export the customer listing (no password) as JSON Lines; returns the
    exported objects read back from the files."""
    out_root = out_root or new_work_dir(spark, "export")
    listing = scan_table(spark, root, "customers").select(*CUSTOMER_EXPORT)
    path = _export(listing, f"{out_root}/customers.json")
    return read_exported(spark, path, "customer_id")


def statistics_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The statistics page's four charts; each chart's JSON document is
    written under ``out_root``/chart=NAME."""
    out_root = out_root or new_work_dir(spark, "statistics")
    report = _statistics(scan_table(spark, root, "rentals"), scan_table(spark, root, "cars"),
                         scan_table(spark, root, "customers"))
    report.write.parquet(f"{out_root}/report")
    report = spark.read.parquet(f"{out_root}/report")
    report.select("chart", "json").write.partitionBy("chart").text(f"{out_root}/charts")
    return report
