"""Fleet and customer analytics over the whole rental history.

Wherever a report groups by a car attribute, rentals are first aggregated
per car (a partial aggregate that shrinks the fact table to one row per
car and month), and only then joined to the car table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import ci_equals, month_of
from .reports import MONEY_SUM


def make_key(make="make"):
    """A make as a grouping key: trimmed of spaces and lower-cased."""
    return F.lower(F.trim(F.col(make)))


def not_cancelled(status="status"):
    """Counts as revenue: not Cancelled ignoring case (null status counts)."""
    return F.coalesce(~ci_equals(status, "Cancelled"), F.lit(True))


def customer_lifetime_value(customers: DataFrame, rentals: DataFrame) -> DataFrame:
    """Per customer: rentals, completed rentals, spend on completed rentals,
    and first and last rental start. Customers without rentals get zeros."""
    done = ci_equals("status", "Completed")
    per = (rentals.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("rentals"),
                F.count_if(done).alias("completed"),
                F.sum(F.when(done, F.col("total_cost"))).alias("spend"),
                F.min("start_date").alias("first_start"),
                F.max("start_date").alias("last_start")))
    return (customers.select("customer_id").join(per, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("completed", F.lit(0)).cast("bigint").alias("completed"),
                    F.coalesce("spend", F.lit(0)).cast(MONEY_SUM).alias("spend"),
                    "first_start", "last_start"))


def _renting(rentals: DataFrame) -> DataFrame:
    return (rentals.filter(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
                   .select("customer_id", month_of("start_date").alias("month")))


def monthly_active_renters(rentals: DataFrame) -> DataFrame:
    """Distinct customers and rentals per start month, any status."""
    return (_renting(rentals).groupBy("month")
            .agg(F.count_distinct("customer_id").alias("renters"),
                 F.count(F.lit(1)).alias("rentals")))


def approx_monthly_active_renters(rentals: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct renting customers per start month (HyperLogLog++).

    One fixed-size sketch per month is merged across tasks, so the cost is a
    single pass with no shuffle of customer ids.
    """
    return (_renting(rentals).groupBy("month")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint")
                 .alias("renters_estimate")))


def revenue_by_make_month(rentals: DataFrame, cars: DataFrame) -> DataFrame:
    """Rentals, revenue (not cancelled) and cancellations per make and month."""
    per_car = (rentals.filter(F.col("car_id").isNotNull())
               .groupBy("car_id", month_of("start_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.when(not_cancelled(), F.col("total_cost"))).alias("rev"),
                    F.count_if(ci_equals("status", "Cancelled")).alias("c")))
    joined = per_car.join(cars.select("car_id", make_key().alias("make_key")), "car_id")
    return (joined.groupBy("make_key", "month")
            .agg(F.sum("n").cast("bigint").alias("rentals"),
                 F.coalesce(F.sum("rev"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                 F.sum("c").cast("bigint").alias("cancelled")))


def car_earnings(rentals: DataFrame, cars: DataFrame) -> DataFrame:
    """Every car with its earnings from rentals that were not cancelled."""
    earned = (rentals.filter(F.col("car_id").isNotNull() & not_cancelled())
              .groupBy("car_id").agg(F.sum("total_cost").alias("earned")))
    return (cars.select("car_id", "make").join(earned, "car_id", "left")
            .withColumn("earned", F.coalesce("earned", F.lit(0)).cast(MONEY_SUM)))


def top_cars_per_make(rentals: DataFrame, cars: DataFrame, k: int = 3) -> DataFrame:
    """For each make, the ``k`` cars that earned most (ties to lower car id).

    The rank filter becomes a per-task group limit before the shuffle, so a
    make with a huge fleet sends only k rows per task.
    """
    per_car = car_earnings(rentals, cars).withColumn("make_key", make_key())
    w = Window.partitionBy("make_key").orderBy(F.col("earned").desc(), F.col("car_id").asc())
    return (per_car.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("make_key", "car_id", "earned", F.col("rank").cast("int")))


def rental_days():
    return F.datediff(F.col("end_date"), F.col("start_date"))


def rental_duration_quantiles(rentals: DataFrame, cars: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rental length per make.

    Each task keeps a mergeable quantile summary per make, so a make holding
    most rentals costs no more than any other. Rank error is at most
    n / accuracy.
    """
    r = (rentals.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
         .select("car_id", rental_days().alias("days")))
    joined = r.join(cars.select("car_id", make_key().alias("make_key")), "car_id")
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("make_key")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("make_key", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def fleet_utilization(cars: DataFrame, rentals: DataFrame, year: int = 2025) -> DataFrame:
    """Share of a calendar year each car spent on rentals not cancelled.

    A rental covers start up to but excluding end; overlapping rentals each
    count, so the share can exceed 1.
    """
    lo = F.lit(dt.date(year, 1, 1))
    hi = F.lit(dt.date(year + 1, 1, 1))
    days_in_year = (dt.date(year + 1, 1, 1) - dt.date(year, 1, 1)).days
    covered = F.greatest(F.lit(0), F.datediff(F.least("end_date", hi),
                                              F.greatest("start_date", lo)))
    per = (rentals.filter(F.col("car_id").isNotNull() & not_cancelled()
                          & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                          & (F.col("start_date") < hi) & (F.col("end_date") > lo))
           .groupBy("car_id").agg(F.sum(covered).alias("rented_days")))
    return (cars.select("car_id").join(per, "car_id", "left")
            .select("car_id", F.coalesce("rented_days", F.lit(0)).cast("bigint").alias("rented_days"))
            .withColumn("utilization", F.col("rented_days") / F.lit(float(days_in_year))))


def car_status_audit(cars: DataFrame, rentals: DataFrame) -> DataFrame:
    """Cars whose status flag disagrees with their ongoing rentals."""
    open_ = (rentals.filter(ci_equals("status", "Ongoing") & F.col("car_id").isNotNull())
             .groupBy("car_id").agg(F.count(F.lit(1)).alias("open")))
    x = (cars.select("car_id", "status").join(open_, "car_id", "left")
         .withColumn("open", F.coalesce("open", F.lit(0)).cast("bigint")))
    rented = F.coalesce(ci_equals("status", "Rented"), F.lit(False))
    issue = (F.when(F.col("open") >= 2, "several_ongoing")
             .when(rented & (F.col("open") == 0), "rented_without_rental")
             .when(~rented & (F.col("open") >= 1), "ongoing_rental_on_free_car"))
    return x.withColumn("issue", issue).filter(F.col("issue").isNotNull())


def payment_reconciliation(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Each rental's cost against what was paid, plus payments with no rental.

    Payments are aggregated per rental before the join. Payments whose
    rental is unknown give one ``orphan`` row per rental id, and those with
    no rental id one more row with a null id.
    """
    paid = payments.groupBy("rental_id").agg(
        F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments"))
    r = rentals.select("rental_id", F.col("total_cost").alias("cost"), F.lit(True).alias("_r"))
    # A null rental id never equals anything, so its group stays its own row.
    j = r.join(paid, "rental_id", "full_outer")
    paid_c = F.coalesce("paid", F.lit(0)).cast(MONEY_SUM)
    n = F.coalesce("payments", F.lit(0)).cast("bigint")
    state = (F.when(F.col("_r").isNull(), "orphan")
             .when(n == 0, "unpaid")
             .when(F.col("cost").isNull(), "unknown_cost")
             .when(paid_c == F.col("cost"), "balanced")
             .when(paid_c < F.col("cost"), "underpaid")
             .otherwise("overpaid"))
    return j.select("rental_id", "cost", paid_c.alias("paid"), n.alias("payments"),
                    state.alias("state"))


def popular_requested_cars(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Cars named by at least ``share`` of the booking requests that name a car.

    Counting is exact and costs one partial aggregate: each task keeps one
    counter per car it saw, so even the hottest car adds a single row per
    task to the shuffle. The total is a scalar subquery over the same counts.
    """
    counts = (requests.filter(F.col("car_id").isNotNull())
              .groupBy("car_id").agg(F.count(F.lit(1)).alias("count_estimate")))
    total = counts.select(F.sum("count_estimate")).scalar()
    return counts.filter(F.col("count_estimate") >= total * F.lit(share))


def payment_method_key(method="payment_method"):
    """A payment method as entered, trimmed and lower-cased ('Card', ' UPI'
    and 'card' are one method); null stays null."""
    return F.lower(F.trim(F.col(method)))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments and amount per payment month and normalised method, with each
    method's share of the month's payments."""
    per = (payments.groupBy(month_of("payment_date").alias("month"),
                            payment_method_key().alias("method"))
           .agg(F.count(F.lit(1)).alias("payments"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("amount")))
    # The window runs over the aggregated rows: a few methods per month.
    month_total = F.sum("payments").over(Window.partitionBy("month"))
    return per.withColumn("share", F.col("payments") / month_total)


def cancellation_rate_by_make(rentals: DataFrame, cars: DataFrame) -> DataFrame:
    """Rentals and cancellations per make (trimmed, lower case), and the
    cancelled share. Rentals are counted per car first, then joined."""
    per_car = (rentals.filter(F.col("car_id").isNotNull())
               .groupBy("car_id")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(ci_equals("status", "Cancelled")).alias("c")))
    joined = per_car.join(cars.select("car_id", make_key().alias("make_key")), "car_id")
    return (joined.groupBy("make_key")
            .agg(F.sum("n").cast("bigint").alias("rentals"),
                 F.sum("c").cast("bigint").alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("rentals")))


def renter_retention(rentals: DataFrame) -> DataFrame:
    """Of the customers who first rented in a month, how many rented again in
    each later month.

    Rentals of any status count if they name a customer and a start. Each
    customer's distinct months are gathered first, of which there are few
    however often they rent. Returns ``cohort`` (yyyy-MM), ``months_later``,
    ``renters`` and ``share`` of the cohort.
    """
    month = F.year("start_date") * 12 + F.month("start_date")
    per = (rentals.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
           .groupBy("customer_id").agg(F.min("start_date").alias("first"), F.min(month).alias("start"), F.collect_set(month).alias("months")))
    counts = (per.select(month_of("first").alias("cohort"), F.explode("months").alias("month"), "start")
              .groupBy("cohort", (F.col("month") - F.col("start")).cast("int").alias("months_later"))
              .agg(F.count(F.lit(1)).alias("renters")))
    # All of a cohort rented in its first month.
    cohort = F.max("renters").over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("renters") / cohort)
