"""Admin and customer pages that join rentals to their customer and car.

All joins are inner equi-joins from a foreign key to a primary key, so a
rental with a null or unknown customer or car drops out. Spark chooses the
join algorithm; with adaptive execution a small side becomes a broadcast at
run time and a hot car or customer key is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import ci_equals, concat_space, contains_ci
from .sequence import ordinal

RENTAL_COLUMNS = ["rental_id", "customer_id", "car_id", "start_date", "end_date",
                  "total_cost", "status"]


def _with_names(rentals: DataFrame, customers: DataFrame, cars: DataFrame,
                car_cols=("make", "model")) -> DataFrame:
    cust = customers.select("customer_id", "first_name", "last_name")
    car = cars.select("car_id", *car_cols)
    return rentals.join(cust, "customer_id").join(car, "car_id")


def customer_profiles(customers: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Contact details and full name of the customers listed in ``ids``
    (a DataFrame with ``customer_id``), or of all customers. Never the
    password."""
    df = customers if ids is None else customers.join(ids.select("customer_id"), "customer_id",
                                                      "left_semi")
    return df.select("customer_id", "first_name", "last_name",
                     concat_space("first_name", "last_name").alias("full_name"),
                     "email", "phone", "address")


def _customer_rentals(rentals: DataFrame, cars: DataFrame, ids: DataFrame | None,
                      active: bool) -> DataFrame:
    r = rentals.filter(F.col("status").isNotNull())
    ongoing = ci_equals("status", "Ongoing")
    r = r.filter(ongoing if active else ~ongoing)
    if ids is not None:
        r = r.join(ids.select("customer_id"), "customer_id", "left_semi")
    car = cars.select("car_id", "make", "model", "registration_number")
    return r.join(car, "car_id").select("customer_id", *[c for c in RENTAL_COLUMNS
                                                         if c != "customer_id"],
                                        "make", "model", "registration_number")


def customer_active_rentals(rentals: DataFrame, cars: DataFrame,
                            ids: DataFrame | None = None) -> DataFrame:
    """Each listed customer's ongoing rentals with the car's make, model and
    registration. Order by start_date descending when presenting."""
    return _customer_rentals(rentals, cars, ids, True)


def customer_past_rentals(rentals: DataFrame, cars: DataFrame,
                          ids: DataFrame | None = None) -> DataFrame:
    """As ``customer_active_rentals`` for rentals that are not ongoing; a
    rental with a null status is in neither list."""
    return _customer_rentals(rentals, cars, ids, False)


def active_rentals(rentals: DataFrame, customers: DataFrame, cars: DataFrame) -> DataFrame:
    """Ongoing rentals with the customer's names and the car's make and model."""
    ongoing = rentals.filter(ci_equals("status", "Ongoing"))
    return _with_names(ongoing, customers, cars).select(
        *RENTAL_COLUMNS, "first_name", "last_name", "make", "model")


def rental_history(rentals: DataFrame, customers: DataFrame, cars: DataFrame) -> DataFrame:
    """Every joined rental, newest rental id first (``position`` 1, 2, ...)."""
    joined = _with_names(rentals, customers, cars).select(
        *RENTAL_COLUMNS, "first_name", "last_name", "make", "model")
    return ordinal(joined, [F.col("rental_id").desc()])


def search_rentals(rentals: DataFrame, customers: DataFrame, cars: DataFrame,
                   term: str) -> DataFrame:
    """Rentals whose customer's first or last name or car's model contains
    ``term`` ignoring case."""
    joined = _with_names(rentals, customers, cars, car_cols=("model",))
    cond = (contains_ci("first_name", term) | contains_ci("last_name", term)
            | contains_ci("model", term))
    return joined.filter(F.coalesce(cond, F.lit(False))).select(
        *RENTAL_COLUMNS, "first_name", "last_name", "model")


def customer_profile_page(customers: DataFrame, rentals: DataFrame,
                          cars: DataFrame) -> DataFrame:
    """Each customer's active and past rentals with the rented car.

    A rental with a null status is in neither section. Within a customer's
    section, ``position`` runs by start date (latest first, null last), then
    rental id descending.
    """
    cust = customers.select("customer_id",
                            concat_space("first_name", "last_name").alias("full_name"),
                            "email", "phone")
    car = cars.select("car_id", "make", "model", "registration_number")
    joined = (rentals.filter(F.col("status").isNotNull())
              .join(cust, "customer_id").join(car, "car_id")
              .withColumn("section", F.when(ci_equals("status", "Ongoing"), "active")
                          .otherwise("past")))
    joined = joined.select("customer_id", "full_name", "email", "phone", "rental_id",
                           "section", "make", "model", "registration_number",
                           "start_date", "end_date", "total_cost", "status")
    out = ordinal(joined, [F.col("start_date").desc_nulls_last(),
                           F.col("rental_id").desc()],
                  by=["customer_id", "section"])
    return out.withColumn("position", F.col("position").cast("int"))


def recent_activity(rentals: DataFrame, customers: DataFrame, cars: DataFrame,
                    n: int = 5) -> DataFrame:
    """Dashboard feed: the ``n`` joined rentals with the highest rental ids.

    The limit applies after the joins, and is a per-partition top-k
    (TakeOrderedAndProject), so only ``n`` rows per task are shuffled.
    """
    joined = _with_names(rentals, customers, cars).select(
        "rental_id", F.col("start_date").alias("date"),
        concat_space("first_name", "last_name").alias("customer"),
        concat_space("make", "model").alias("car"),
        F.col("status").alias("action"))
    top = joined.orderBy(F.col("rental_id").desc()).limit(n)
    # At most n rows remain, so an unpartitioned window is bounded.
    return top.withColumn("position",
                          F.row_number().over(Window.orderBy(F.col("rental_id").desc())))
