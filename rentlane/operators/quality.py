"""Table-wide data-quality jobs: declared constraints, duplicate keys,
orphaned foreign keys and the form rules of the request logs.

Each check is a column expression evaluated in one pass; row-level checks
return their rows with a sorted ``violations`` array.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.expr import missing_text, parse_form_date, sorted_violations


def constraint_violations(df: DataFrame, name: str) -> DataFrame:
    """``df`` plus ``violations``: NOT NULL, length and enumeration codes."""
    checks = []
    for c in schemas.NOT_NULL.get(name, []):
        checks.append((F.col(c).isNull(), f"not_null:{c}"))
    for c, n in schemas.MAX_LENGTH.get(name, {}).items():
        checks.append((F.coalesce(F.length(c) > n, F.lit(False)), f"length:{c}"))
    for c, allowed in schemas.ENUMS.get(name, {}).items():
        ok = F.lower(F.col(c)).isin([a.lower() for a in allowed])
        checks.append((F.col(c).isNotNull() & ~ok, f"enum:{c}"))
    if not checks:
        return df.withColumn("violations", F.array().cast("array<string>"))
    return df.withColumn("violations", sorted_violations(*checks))


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows: every table's first column, plus
    customers.email and cars.registration_number compared ignoring case.
    Nulls never collide."""
    checks = [(name, schemas.PRIMARY_KEY[name], False) for name in tables]
    if "customers" in tables:
        checks.append(("customers", "email", True))
    if "cars" in tables:
        checks.append(("cars", "registration_number", True))
    parts = []
    for name, column, text in checks:
        key = F.lower(F.col(column)) if text else F.col(column).cast("string")
        parts.append(tables[name].select(key.alias("key_value"))
                     .filter(F.col("key_value").isNotNull())
                     .groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
                     .filter(F.col("occurrences") > 1)
                     .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                             "key_value", "occurrences"))
    return reduce(DataFrame.unionByName, parts)


# The five declared foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("rentals", "customer_id", "customers", "customer_id"),
    ("rentals", "car_id", "cars", "car_id"),
    ("payments", "rental_id", "rentals", "rental_id"),
    ("customer_points", "customer_id", "customers", "customer_id"),
    ("reward_history", "customer_id", "customers", "customer_id"),
]


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent row."""
    parts = []
    for child, column, parent, pkey in FOREIGN_KEYS:
        c = tables[child]
        keys = tables[parent].select(F.col(pkey).alias(column))
        orphans = (c.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
                   .select(F.lit(f"{child}.{column}").alias("fk"),
                           F.col(schemas.PRIMARY_KEY[child]).alias("row_id"),
                           F.col(column).alias("missing_id")))
        parts.append(orphans)
    return reduce(DataFrame.unionByName, parts)


# Sign-up form rules: a lower-case e-mail address, a ten-digit phone number
# and a password of six or more characters with upper and lower case, a
# digit and one of the listed special characters.
EMAIL_PATTERN = r"\A[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"
CUSTOMER_FIELDS = ["first_name", "last_name", "email", "phone", "address"]


def validate_customers(requests: DataFrame) -> DataFrame:
    """Registration and profile-edit requests checked against the form rules.

    Registration also requires a password; an edit may leave it empty.
    """
    reg = F.col("action") == "register"
    checks = [(missing_text(f), f"missing:{f}") for f in CUSTOMER_FIELDS]
    checks.append((reg & missing_text("password"), "missing:password"))
    checks.append((~missing_text("email") & ~F.col("email").rlike(EMAIL_PATTERN), "email_format"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    checks.append((~missing_text("phone") & (F.length(digits) != 10), "phone_format"))
    pw = F.col("password")
    weak = ((F.length(pw) < 6) | ~pw.rlike("[A-Z]") | ~pw.rlike("[a-z]") | ~pw.rlike("[0-9]")
            | ~pw.rlike("[!@#$%^&*]"))
    checks.append((~missing_text("password") & weak, "password_rule"))
    return (requests.filter(F.col("action").isin("register", "update"))
            .select("request_id", "action", sorted_violations(*checks).alias("violations")))


def _trim_ws(c):
    return F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")


def valid_year(c="year"):
    return F.col(c).rlike(r"\A-?[0-9]{1,9}\z") & \
        F.expr(f"try_cast(`{c}` AS INT)").between(1900, 2099)


def validate_cars(requests: DataFrame) -> DataFrame:
    """Car add and update requests checked against the admin form rules."""
    checks = [(missing_text(f), f"missing:{f}")
              for f in ["year", "registration_number", "price_per_day", "status"]]
    no_make = F.coalesce(_trim_ws("make") == "", F.lit(True))
    no_model = F.coalesce(_trim_ws("model") == "", F.lit(True))
    checks.append((no_make & no_model, "no_name"))
    checks.append((~missing_text("year") & ~F.coalesce(valid_year(), F.lit(False)), "year_range"))
    price = F.col("price_per_day")
    is_number = price.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z")
    value = F.expr("try_cast(price_per_day AS DECIMAL(38, 18))")
    bad_price = (~is_number | F.coalesce(value < 0, F.lit(False))
                 | (F.length(F.regexp_extract(price, r"\.([0-9]*)\z", 1)) > 2))
    checks.append((~missing_text("price_per_day") & bad_price, "price"))
    checks.append((~missing_text("status") & ~F.col("status").isin(*schemas.CAR_STATUSES), "status"))
    return (requests.filter(F.col("action").isin("add", "update"))
            .select("request_id", "action", sorted_violations(*checks).alias("violations")))


def booking_checks(requests: DataFrame, policy: str = "strict", as_of: dt.date | None = None) -> DataFrame:
    """Booking requests with parsed dates, days and the first failed check.

    ``check`` is missing_fields, invalid_date, past_date, invalid_range or ok.
    Dates are past when they lie before ``as_of``, if that is given. The
    ``checkout`` policy accepts zero or negative days, ``strict`` does not.
    """
    if policy not in ("strict", "checkout"):
        raise ValueError(f"unknown booking policy: {policy}")
    start = parse_form_date("start_date")
    end = parse_form_date("end_date")
    x = requests.withColumn("start", start).withColumn("end", end)
    days = F.datediff("end", "start")
    past = F.least("start", "end") < F.lit(as_of).cast("date")
    check = (F.when(F.col("customer_id").isNull() | F.col("car_id").isNull()
                    | F.col("start_date").isNull() | F.col("end_date").isNull(), "missing_fields")
             .when(F.col("start").isNull() | F.col("end").isNull(), "invalid_date")
             .when(past, "past_date")
             .when((days < 1) & F.lit(policy == "strict"), "invalid_range")
             .otherwise("ok"))
    return x.withColumn("days", days).withColumn("check", check)


def validate_bookings(requests: DataFrame, policy: str = "strict", as_of: dt.date | None = None) -> DataFrame:
    """Booking requests: fields present, real dates that are not past, at least
    one day; see ``booking_checks``."""
    return (booking_checks(requests.filter(F.col("action") == "book"), policy, as_of)
            .select("request_id", F.col("check").alias("outcome"), "start", "end", "days"))


def validate_payments(requests: DataFrame) -> DataFrame:
    """Payment details of booking requests by method; card expiry normalised
    to MM/YY from its first four digits."""
    m = F.col("payment_method")
    card = F.coalesce(m == "card", F.lit(False))
    upi = F.coalesce(m == "upi", F.lit(False))
    digits = F.regexp_replace("expiry", "[^0-9]", "")
    month = F.substring(digits, 1, 2)
    bad_month = (F.coalesce(F.length(digits), F.lit(0)) < 2) | \
        ~F.coalesce(F.when(F.length(month) == 2, month.cast("int")).between(1, 12), F.lit(False))
    holder_ok = F.coalesce(F.col("cardholder").rlike(r"\A[\p{L} ]+\z"), F.lit(False))
    upi_ok = F.coalesce(F.col("upi_id").contains("@"), F.lit(False))
    checks = [
        (~F.coalesce(m.isin("card", "upi", "cash"), F.lit(False)), "method"),
        (card & ~holder_ok, "holder"),
        (card & bad_month, "expiry_month"),
        (upi & ~upi_ok, "upi"),
    ]
    d4 = F.substring(digits, 1, 4)
    norm = F.when(F.length(d4) >= 3, F.concat(F.substring(d4, 1, 2), F.lit("/"),
                                                F.substring(d4, 3, 2))).otherwise(d4)
    return (requests.filter(F.col("action") == "book")
            .select("request_id", sorted_violations(*checks).alias("violations"),
                    F.when(card, norm).alias("expiry_norm")))
