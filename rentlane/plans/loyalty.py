"""Loyalty jobs: reports over balances and the ledger, and the jobs that
write new balance or ledger tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expr import wall_time
from ..operators import loyalty
from ..session import new_work_dir
from ..sources.store import finish, read_back, read_files, write_typed
from ..sources.tables import scan_table

# Time stamped on balances the rewards page creates.
PAGE_AS_OF = dt.datetime(2026, 1, 1)


def _t(spark, root, name):
    return scan_table(spark, root, name)


def loyalty_status(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.loyalty_status(_t(spark, root, "customers"), _t(spark, root, "customer_points"))


def tier_benefits(spark: SparkSession, root: str) -> DataFrame:
    status = loyalty.loyalty_status(_t(spark, root, "customers"),
                                    _t(spark, root, "customer_points"))
    return loyalty.tier_benefits(status)


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.tier_distribution(_t(spark, root, "customers"),
                                     _t(spark, root, "customer_points"))


def recent_rewards(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return loyalty.recent_rewards(_t(spark, root, "reward_history"), n)


def points_balance_history(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.points_balance_history(_t(spark, root, "reward_history"))


def loyalty_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.loyalty_reconciliation(_t(spark, root, "customer_points"),
                                          _t(spark, root, "reward_history"))


def init_points(spark: SparkSession, root: str, as_of: dt.datetime = PAGE_AS_OF,
                out_root: str | None = None) -> DataFrame:
    """Write the balance table with a zero Bronze balance for every customer
    lacking one; returns the new table."""
    out_root = out_root or new_work_dir(spark, "init-points")
    new = loyalty.init_points(_t(spark, root, "customers"), _t(spark, root, "customer_points"),
                              as_of)
    write_typed(new, out_root, "customer_points")
    finish(spark, out_root, ["customer_points"])
    return read_back(spark, out_root, "customer_points")


def accrue_points(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2025, 10, 1),
                  out_root: str | None = None) -> DataFrame:
    """Add ledger points credited since ``since`` to the balances and write
    the new balance table; returns it."""
    out_root = out_root or new_work_dir(spark, "accrue-points")
    ledger = _t(spark, root, "reward_history")
    batch = ledger.filter(F.col("created_at") >= wall_time(since))
    new = loyalty.accrue_points(_t(spark, root, "customer_points"), batch)
    write_typed(new, out_root, "customer_points")
    finish(spark, out_root, ["customer_points"])
    return read_back(spark, out_root, "customer_points")


def reward_ledger(spark: SparkSession, root: str, as_of: dt.datetime = PAGE_AS_OF,
                  out_root: str | None = None) -> DataFrame:
    """Append RENTAL rows for completed rentals lacking one and write the new
    ledger; returns the appended rows with their rental ids."""
    out_root = out_root or new_work_dir(spark, "reward-ledger")
    ledger = _t(spark, root, "reward_history")
    new = loyalty.reward_ledger(_t(spark, root, "rentals"), ledger,
                                _t(spark, root, "customers"), as_of)
    write_typed(new, f"{out_root}/appended", "reward_history")
    appended = read_files(spark, f"{out_root}/appended", "reward_history")
    write_typed(ledger.unionByName(appended.select(*ledger.columns)), out_root, "reward_history")
    finish(spark, out_root, ["reward_history"])
    rid = F.regexp_extract("description", r"#([0-9]+)\z", 1).cast("bigint")
    return appended.select(rid.alias("rental_id"), "history_id", "customer_id", "points_earned",
                           "transaction_type", "description")


def rewards_page(spark: SparkSession, root: str, as_of: dt.datetime = PAGE_AS_OF,
                 out_root: str | None = None) -> DataFrame:
    """The rewards page for every customer. Viewing it creates a zero Bronze
    balance for customers without one, so the new balance table is written
    first."""
    out_root = out_root or new_work_dir(spark, "rewards-page")
    customers = _t(spark, root, "customers")
    balances = loyalty.init_points(customers, _t(spark, root, "customer_points"), as_of)
    write_typed(balances, out_root, "customer_points")
    finish(spark, out_root, ["customer_points"])
    return loyalty.rewards_page(customers, read_back(spark, out_root, "customer_points"),
                                _t(spark, root, "reward_history"))
