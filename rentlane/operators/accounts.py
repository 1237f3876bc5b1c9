"""Merging accounts of one person, with all rows that refer to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import tier_of
from .changes import ChangeResult, _resolved


def merge_map(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``kept_id`` of every account that shares its email
    with another, and the ``email``; the smallest id of a group is kept.

    Emails are equal after trimming spaces and lower-casing; empty ones match
    nothing.
    """
    keyed = customers.select("customer_id", F.lower(F.trim("email")).alias("email")).where(F.col("email") != "")
    # Written first, so that the join can split an email with very many accounts.
    groups = _resolved(keyed.groupBy("email").agg(F.min("customer_id").alias("kept_id"), F.count(F.lit(1)).alias("accounts"))
                       .where("accounts > 1").drop("accounts"))
    return keyed.join(groups, "email").select("customer_id", "kept_id", "email")


def _passed_on(table: DataFrame, merged: DataFrame) -> DataFrame:
    """``table`` with merged accounts' rows under the account that stays."""
    moved = table.join(merged.select("customer_id", "kept_id"), "customer_id", "left")
    return moved.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*table.columns)


def merge_duplicate_customers(tables: dict[str, DataFrame]) -> ChangeResult:
    """Merge accounts with one email into the one with the smallest id.

    That account keeps its own fields; rentals and ledger rows of the others
    pass to it, and the balances of the group become one. Rows of unknown
    customers stay as they are. ``outcomes`` has one row per group:
    ``customer_id``, ``email``, ``merged`` (accounts removed), ``rentals``,
    ``points`` and ``tier`` of the whole group. Run on the tables it returns,
    it finds nothing.
    """
    customers, rentals, balances = (tables[n] for n in ("customers", "rentals", "customer_points"))
    merged = _resolved(merge_map(customers))
    # Totals per account first, so a busy one brings a single row to the join.
    rented = rentals.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"))
    held = balances.groupBy("customer_id").agg(F.coalesce(F.sum("points"), F.lit(0)).alias("points"),
                                               F.max("last_updated").alias("last_updated"), F.lit(True).alias("has_balance"))
    groups = _resolved(
        merged.join(rented, "customer_id", "left").join(held, "customer_id", "left")
        .groupBy(F.col("kept_id").alias("customer_id"), "email")
        .agg((F.count(F.lit(1)) - 1).alias("merged"), F.coalesce(F.sum("rentals"), F.lit(0)).alias("rentals"),
             F.coalesce(F.sum("points"), F.lit(0)).alias("points"), F.max("last_updated").alias("last_updated"),
             F.max("has_balance").alias("has_balance"))
        .withColumn("tier", tier_of("points")))
    gone = merged.where("customer_id != kept_id")
    combined = groups.where("has_balance").select(*balances.columns)
    return ChangeResult(
        groups.select("customer_id", "email", "merged", "rentals", "points", "tier"),
        {"customers": customers.join(gone, "customer_id", "left_anti"),
         "rentals": _passed_on(rentals, gone),
         "reward_history": _passed_on(tables["reward_history"], gone),
         "customer_points": balances.join(merged, "customer_id", "left_anti").unionByName(combined)})
