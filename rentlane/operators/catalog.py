"""Catalogue and admin search over the fleet and the customer list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import ci_equals, concat_space, contains_ci, missing_text
from .sequence import ordinal

CAR_COLUMNS = ["car_id", "model", "make", "year", "registration_number",
               "status", "price_per_day"]
CUSTOMER_LISTING = ["customer_id", "first_name", "last_name", "email", "phone",
                    "address"]


def is_available(status="status"):
    """Bookable: the status flag equals Available ignoring case."""
    return F.coalesce(ci_equals(status, "Available"), F.lit(False))


def available_cars(cars: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Cars that can be booked now, with their daily price; only those listed
    in ``ids`` (a DataFrame with ``car_id``) when given.

    Availability is the status flag only; rentals and dates are not read.
    """
    df = cars if ids is None else cars.join(ids.select("car_id"), "car_id", "left_semi")
    return (df.filter(is_available())
              .select("car_id", "make", "model", "year", "price_per_day"))


def browse_cars(cars: DataFrame, make: str | None = None,
                sort: str | None = None) -> DataFrame:
    """Customer catalogue: an optional make filter, available cars first.

    ``sort`` is ``price_asc``, ``price_desc`` or ``status``; anything else
    (and an empty make) is ignored. Ties go to the lower car_id. Adds
    ``position`` 1, 2, 3 in catalogue order.
    """
    df = cars
    if make:
        df = df.filter(ci_equals("make", make))
    rank = F.when(is_available(), 0).otherwise(1)
    keys = [rank]
    if sort == "price_asc":
        keys.append(F.col("price_per_day").asc_nulls_first())
    elif sort == "price_desc":
        keys.append(F.col("price_per_day").desc_nulls_last())
    elif sort == "status":
        keys.append(F.col("status").asc_nulls_first())
    keys.append(F.col("car_id").asc_nulls_first())
    out = ordinal(df.select("car_id", "make", "model", "year", "status", "price_per_day"),
                  keys)
    return out.withColumn("position", F.col("position").cast("int"))


def fleet_listing(cars: DataFrame) -> DataFrame:
    """Catalogue feed: display label, year and registration text, whole-unit
    price and a rentable flag for every car.

    Empty text counts as missing; year 0 counts as missing. Prices round
    half to even (150.50 gives 150). Rentable needs the exact status
    'Available'.
    """
    has_make = ~missing_text("make")
    has_model = ~missing_text("model")
    label = (F.when(has_make & has_model, concat_space("make", "model"))
             .when(has_make, F.col("make"))
             .when(has_model, F.col("model"))
             .otherwise(F.lit("Unknown Vehicle")))
    year_text = F.when(F.col("year").isNull() | (F.col("year") == 0), "N/A") \
                 .otherwise(F.col("year").cast("string"))
    reg_text = F.when(missing_text("registration_number"), "N/A") \
                .otherwise(F.col("registration_number"))
    return cars.select(
        "car_id",
        label.alias("label"),
        year_text.alias("year_text"),
        reg_text.alias("registration_text"),
        F.bround("price_per_day", 0).cast("bigint").alias("price_whole"),
        F.coalesce(F.col("status") == "Available", F.lit(False)).alias("rentable"))


def search_customers(customers: DataFrame, term: str) -> DataFrame:
    """Customers whose first name, last name or email contains ``term``,
    ignoring case; ``%`` and ``_`` are wildcards. Never returns the password.
    """
    cond = (contains_ci("first_name", term) | contains_ci("last_name", term)
            | contains_ci("email", term))
    return customers.filter(F.coalesce(cond, F.lit(False))).select(*CUSTOMER_LISTING)


def search_cars(cars: DataFrame, term: str) -> DataFrame:
    """Cars whose model or status contains ``term`` ignoring case. The make
    is not searched."""
    cond = contains_ci("model", term) | contains_ci("status", term)
    return cars.filter(F.coalesce(cond, F.lit(False))).select(*CAR_COLUMNS)


def distinct_makes(cars: DataFrame) -> DataFrame:
    """The makes of the whole fleet, one row per make ignoring case.

    Padded makes are their own make; null makes give no row. ``make`` is
    one stored spelling of the group.
    """
    return (cars.filter(F.col("make").isNotNull())
                .groupBy(F.lower("make").alias("make_key"))
                .agg(F.min("make").alias("make")))
