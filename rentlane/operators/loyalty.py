"""Loyalty accounting: the points ledger, balances, tiers and the rewards page.

A completed rental earns one point per full 100 of its cost, truncated
toward zero per rental. A balance's tier follows its points: Gold from
1000, Silver from 500, else Bronze.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import (GOLD_POINTS, SILVER_POINTS, ci_equals, concat_space,
                              points_for_cost, tier_of, wall_time)
from .sequence import assign_ids_above, running_sum

# Benefits the rewards page enables per tier, in page order.
TIER_BENEFITS = {
    "Bronze": [],
    "Silver": ["bronze_benefits", "silver_5_percent_off"],
    "Gold": ["bronze_benefits", "silver_5_percent_off", "gold_10_percent_off_or_upgrade"],
}
RENTAL_CREDIT = "Points earned for rental #"


def customer_balances(customers: DataFrame, customer_points: DataFrame) -> DataFrame:
    """Every customer with their points (0 without a balance row) and tier."""
    pts = customer_points.select("customer_id", "points")
    return (customers.join(pts, "customer_id", "left")
            .withColumn("points", F.coalesce("points", F.lit(0)).cast("bigint"))
            .withColumn("tier", tier_of("points")))


def _progress(df: DataFrame) -> DataFrame:
    nxt = F.when(F.col("points") < SILVER_POINTS, SILVER_POINTS).otherwise(GOLD_POINTS)
    progress = (F.when(F.col("points") < GOLD_POINTS,
                       F.col("points") * F.lit(100.0) / F.col("next_tier_points"))
                .otherwise(F.lit(100.0)))
    return (df.withColumn("next_tier_points", nxt.cast("int"))
              .withColumn("progress", progress.cast("double")))


def loyalty_status(customers: DataFrame, customer_points: DataFrame) -> DataFrame:
    """Name, points, tier, next tier threshold and progress per customer.

    The threshold is 500 below 500 points, else 1000; progress is points as
    a percentage of it, and 100 from 1000 points.
    """
    b = customer_balances(customers, customer_points)
    b = b.withColumn("name", concat_space("first_name", "last_name"))
    return _progress(b).select("customer_id", "name", "points", "tier",
                               "next_tier_points", "progress")


def tier_benefits(status: DataFrame) -> DataFrame:
    """One row per customer and benefit the page enables for their tier."""
    benefits = F.when(F.col("tier") == "Gold", F.array(*map(F.lit, TIER_BENEFITS["Gold"]))) \
        .when(F.col("tier") == "Silver", F.array(*map(F.lit, TIER_BENEFITS["Silver"]))) \
        .otherwise(F.array().cast("array<string>"))
    return status.select("customer_id", "tier", F.explode(benefits).alias("benefit"))


def tier_distribution(customers: DataFrame, customer_points: DataFrame) -> DataFrame:
    """Customers per tier; no balance counts as Bronze."""
    return (customer_balances(customers.select("customer_id"), customer_points)
            .groupBy("tier").agg(F.count(F.lit(1)).alias("customers")))


def _recent_order():
    return [F.col("created_at").desc_nulls_last(), F.col("history_id").desc()]


def recent_rewards(reward_history: DataFrame, n: int = 10) -> DataFrame:
    """Each customer's ``n`` latest ledger rows, ``position`` 1 to n.

    The rank filter becomes a per-task group limit before the shuffle, so a
    customer with a huge ledger sends only n rows per task.
    """
    w = Window.partitionBy("customer_id").orderBy(*_recent_order())
    return (reward_history.filter(F.col("customer_id").isNotNull())
            .withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n)
            .withColumn("position", F.col("position").cast("int"))
            .select("customer_id", "history_id", "points_earned", "transaction_type",
                    "description", "created_at", "position"))


def rewards_page(customers: DataFrame, customer_points: DataFrame,
                 reward_history: DataFrame, n: int = 10) -> DataFrame:
    """Points, tier, progress and the ``n`` latest ledger rows per customer."""
    recent = (recent_rewards(reward_history, n)
              .groupBy("customer_id")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "position", "history_id", "points_earned", "transaction_type",
                  "created_at"))).alias("_r")))
    recent = recent.select("customer_id", F.transform("_r", lambda r: F.struct(
        r["history_id"].alias("history_id"), r["points_earned"].alias("points_earned"),
        r["transaction_type"].alias("transaction_type"),
        r["created_at"].alias("created_at"))).alias("recent"))
    status = _progress(customer_balances(customers.select("customer_id"), customer_points))
    empty = F.array().cast(recent.schema["recent"].dataType)
    return (status.join(recent, "customer_id", "left")
            .select("customer_id", "points", "tier", "next_tier_points", "progress",
                    F.coalesce("recent", empty).alias("recent")))


def points_balance_history(reward_history: DataFrame) -> DataFrame:
    """Replays the ledger: each customer's balance and tier after every row,
    in created_at order (null first), ties by history_id.

    The running sum is range-partitioned on (customer, time), so a customer
    with a third of the ledger is split across tasks.
    """
    rows = reward_history.filter(F.col("customer_id").isNotNull()).select(
        "history_id", "customer_id", "points_earned", "created_at")
    x = running_sum(rows, "points_earned",
                    [F.col("created_at").asc_nulls_first(), F.col("history_id").asc()],
                    by=["customer_id"], name="balance_after")
    before = F.col("balance_after") - F.coalesce("points_earned", F.lit(0))
    return x.select("history_id", "customer_id", "balance_after",
                    tier_of("balance_after").alias("tier_after"),
                    (tier_of("balance_after") != tier_of(before)).alias("changed"))


def loyalty_reconciliation(customer_points: DataFrame, reward_history: DataFrame) -> DataFrame:
    """Customers whose stored balance differs from their ledger sum, or whose
    stored tier does not follow the stored points."""
    ledger = (reward_history.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.coalesce(F.sum("points_earned"), F.lit(0)).alias("ledger")))
    stored = customer_points.select("customer_id", "points", "tier", F.lit(True).alias("_b"))
    x = stored.join(ledger, "customer_id", "full_outer")
    has = F.col("_b").isNotNull()
    balance = F.coalesce("points", F.lit(0)).cast("bigint")
    ledger_c = F.coalesce("ledger", F.lit(0)).cast("bigint")
    bad_tier = has & ~F.col("tier").eqNullSafe(tier_of("points"))
    return (x.filter((balance != ledger_c) | bad_tier)
            .select("customer_id", balance.alias("balance"), ledger_c.alias("ledger"),
                    "tier", has.alias("has_balance")))


def init_points(customers: DataFrame, customer_points: DataFrame,
                as_of: dt.datetime) -> DataFrame:
    """The balance table plus a 0-point Bronze row, dated ``as_of``, for each
    customer without one. Running it again adds nothing."""
    missing = customers.select("customer_id").join(
        customer_points.select("customer_id"), "customer_id", "left_anti")
    new = missing.select("customer_id", F.lit(0).cast("bigint").alias("points"),
                         F.lit("Bronze").alias("tier"),
                         wall_time(as_of).alias("last_updated"))
    return customer_points.select("customer_id", "points", "tier", "last_updated") \
        .unionByName(new)


def accrue_points(customer_points: DataFrame, earned: DataFrame) -> DataFrame:
    """Additive upsert of ``earned`` (customer_id, points_earned, created_at)
    into the balance table.

    Customers with earned rows get their points increased (creating the
    balance if absent), last_updated set to their latest earned row and the
    tier recomputed; every other balance row is kept unchanged.
    """
    batch = (earned.filter(F.col("customer_id").isNotNull() & F.col("points_earned").isNotNull())
             .groupBy("customer_id")
             .agg(F.sum("points_earned").alias("_add"), F.max("created_at").alias("_at")))
    x = customer_points.select("customer_id", "points", "tier", "last_updated") \
        .join(batch, "customer_id", "full_outer")
    hit = F.col("_add").isNotNull()
    new_points = (F.coalesce("points", F.lit(0)) + F.col("_add")).cast("bigint")
    return x.select(
        "customer_id",
        F.when(hit, new_points).otherwise(F.col("points")).alias("points"),
        F.when(hit, tier_of(new_points)).otherwise(F.col("tier")).alias("tier"),
        F.when(hit, F.col("_at")).otherwise(F.col("last_updated")).alias("last_updated"))


def credited_rental_ids(reward_history: DataFrame) -> DataFrame:
    """Rental ids named at the end of ledger descriptions ('...#123')."""
    rid = F.regexp_extract("description", r"#([0-9]+)\z", 1)
    return (reward_history.select(rid.alias("_rid")).filter(F.col("_rid") != "")
            .distinct())


def reward_ledger(rentals: DataFrame, reward_history: DataFrame, customers: DataFrame,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """New RENTAL ledger rows for completed rentals that lack one.

    A rental qualifies when it is Completed, its customer exists, its cost is
    known and no ledger description ends with '#' and its id. New history
    ids continue from the ledger's largest, in rental id order. Returns the
    new rows with their rental_id.
    """
    done = (rentals.filter(ci_equals("status", "Completed") & F.col("total_cost").isNotNull())
            .join(customers.select("customer_id"), "customer_id", "left_semi")
            .withColumn("_rid", F.col("rental_id").cast("string"))
            .join(credited_rental_ids(reward_history), "_rid", "left_anti"))
    new = done.select("rental_id", "customer_id",
                      points_for_cost("total_cost").alias("points_earned"))
    new = assign_ids_above(new, reward_history, "history_id", [F.col("rental_id").asc()],
                           name="history_id")
    return new.select("rental_id", "history_id", "customer_id", "points_earned",
                      F.lit("RENTAL").alias("transaction_type"),
                      F.concat(F.lit(RENTAL_CREDIT), F.col("rental_id").cast("string"))
                      .alias("description"),
                      wall_time(as_of).alias("created_at"))
