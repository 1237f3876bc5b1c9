"""Bulk table changes: a log of requests in, new tables and one outcome per
request out.

Requests apply in (ts, request_id) order. Instead of replaying them one at a
time, each job validates every request first and then resolves conflicts on
a key (a car, an e-mail, a rental) with an aggregate: the earliest request
that passes every check on that key wins, requests after it see the changed
state, and requests before it keep their own reason. Aggregates are partial
before the shuffle, so a key holding a third of all requests costs no more
than any other, and no key's requests are ever gathered into one task.

New ids continue from the table's largest id in request order; they are
assigned by ``sequence.ordinal`` over all requests with the successful ones
first, so no second join is needed to attach them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.expr import ci_equals, parse_whole_number, points_for_cost, sha256_hex
from ..session import checkpoint_root, stored
from . import loyalty
from .quality import booking_checks
from .sequence import max_id, ordinal

ORDER = ("ts", "request_id")
# Largest total a rental may cost: decimal(10,2) holds values below 10^8.
COST_LIMIT = 100000000
MONEY = T.DecimalType(10, 2)
COMPLETION_NOTE = "Points earned from rental completion (admin)"


@dataclass
class ChangeResult:
    """Per-request outcomes and the new versions of the changed tables."""
    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def _order_struct() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def _first_per(df: DataFrame, keys: list[str], name: str = "_first") -> DataFrame:
    """One row per key: the (ts, request_id) of its earliest row."""
    return df.groupBy(*keys).agg(F.min(_order_struct()).alias(name))


def with_first(df: DataFrame, counted: Column, key: str, name: str) -> DataFrame:
    """``df`` plus the (ts, request_id) of the earliest row of its key for which
    ``counted`` holds.

    The earliest rows are stored first. Joined straight after the grouping they
    would share its partitioning, and Spark could not split a very common key.
    """
    return df.join(stored(_first_per(df.filter(counted), [key], name), "first"), key, "left")


def _is_first(name: str = "_first") -> Column:
    return F.coalesce(_order_struct() == F.col(name), F.lit(False))


def _number_ok(df: DataFrame, ok: Column, floor: Column, name: str) -> DataFrame:
    """Give rows where ``ok`` holds consecutive ids above ``floor`` in request
    order; other rows get null."""
    rank = F.when(ok, 0).otherwise(1)
    numbered = ordinal(df.withColumn("_ok", ok), [rank, F.col("ts").asc(), F.col("request_id").asc()],
                       name="_pos")
    return (numbered.withColumn(name, F.when(F.col("_ok"), floor + F.col("_pos")).cast("long"))
            .drop("_pos"))


def _with_flag(df: DataFrame, other: DataFrame, on: str, flag: str) -> DataFrame:
    """``df`` plus boolean ``flag``: whether ``on`` occurs in ``other``."""
    keys = other.select(on).filter(F.col(on).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, on, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


# ----------------------------------------------------------------- customers

def register_customers(customers: DataFrame, requests: DataFrame) -> ChangeResult:
    """Append new accounts; reject incomplete ones and e-mails already taken.

    E-mails compare ignoring case only. The password is stored as its
    SHA-256 digest and the sign-up time is the request's ts.
    """
    fields = ["first_name", "last_name", "email", "phone", "address", "password"]
    r = requests.withColumn("_ekey", F.lower("email"))
    missing = F.lit(False)
    for f in fields:
        missing = missing | F.col(f).isNull()
    r = r.withColumn("_missing", missing)
    taken = customers.select(F.lower("email").alias("_ekey"))
    r = _with_flag(r, taken, "_ekey", "_taken")
    first = _first_per(r.filter(~F.col("_missing") & ~F.col("_taken")), ["_ekey"])
    r = r.join(first, "_ekey", "left")
    outcome = (F.when(F.col("_missing"), "missing_fields")
               .when(F.col("_taken") | ~_is_first(), "duplicate_email")
               .otherwise("ok"))
    r = r.withColumn("outcome", outcome)
    r = _number_ok(r, F.col("outcome") == "ok", max_id(customers, "customer_id"), "new_id")
    new = r.filter(F.col("outcome") == "ok").select(
        F.col("new_id").alias("customer_id"), "first_name", "last_name", "email",
        sha256_hex("password").alias("password"), "phone", "address",
        F.col("ts").alias("created_at"))
    table = customers.unionByName(new.select(*customers.columns))
    return ChangeResult(r.select("request_id", "outcome", F.col("new_id").alias("customer_id")),
                        {"customers": table})


def _held_by_other(r: DataFrame, table: DataFrame, id_col: str, key_expr: Column,
                   key: str) -> DataFrame:
    """Flag requests whose ``key`` is held by another row of ``table`` before
    the batch. Holder counts per key are aggregated first."""
    holders = (table.select(key_expr.alias(key)).filter(F.col(key).isNotNull())
               .groupBy(key).agg(F.count(F.lit(1)).alias("_holders")))
    own = table.select(F.col(id_col), key_expr.alias("_own_key"))
    r = r.join(own, id_col, "left").join(holders, key, "left")
    mine = F.coalesce(F.col("_own_key") == F.col(key), F.lit(False)).cast("int")
    return r.withColumn("_held", F.coalesce(F.col("_holders"), F.lit(0)) - mine > 0) \
            .drop("_holders", "_own_key")


def _first_claimant(r: DataFrame, candidates: Column, key: str, id_col: str) -> DataFrame:
    """Add ``_claimant``: the id of the earliest candidate request claiming ``key``."""
    claim = (r.filter(candidates & F.col(key).isNotNull()).groupBy(key)
             .agg(F.min_by(F.col(id_col), _order_struct()).alias("_claimant")))
    return r.join(claim, key, "left")


def update_customers(customers: DataFrame, requests: DataFrame) -> ChangeResult:
    """Overwrite the five contact fields of existing customers, and the
    password only when a non-empty new one is given.

    An e-mail held by another customer before the batch, or claimed by an
    earlier successful edit of another customer, is a duplicate. Several
    successful edits of one customer apply in order, so the last wins.
    """
    fields = ["first_name", "last_name", "email", "phone", "address"]
    r = _with_flag(requests, customers.select("customer_id"), "customer_id", "_exists")
    r = r.withColumn("_ekey", F.lower("email"))
    r = _held_by_other(r, customers, "customer_id", F.lower("email"), "_ekey")
    missing = F.lit(False)
    for f in fields:
        missing = missing | F.col(f).isNull()
    r = r.withColumn("_missing", missing)
    cand = F.col("_exists") & ~F.col("_missing") & ~F.col("_held")
    r = _first_claimant(r, cand, "_ekey", "customer_id")
    outcome = (F.when(~F.col("_exists"), "not_found")
               .when(F.col("_missing"), "missing_fields")
               .when(F.col("_held") | (F.col("_claimant") != F.col("customer_id")), "duplicate_email")
               .otherwise("ok"))
    r = r.withColumn("outcome", outcome)
    ok = r.filter(F.col("outcome") == "ok")
    new_pw = F.when(F.coalesce(F.col("password") != "", F.lit(False)), _order_struct())
    edits = ok.groupBy("customer_id").agg(
        F.max_by(F.struct(*fields), _order_struct()).alias("_last"),
        F.max_by(F.col("password"), new_pw).alias("_pw"))
    t = customers.join(edits, "customer_id", "left")
    hit = F.col("_last").isNotNull()
    cols = []
    for c in customers.columns:
        if c in fields:
            cols.append(F.when(hit, F.col("_last")[c]).otherwise(F.col(c)).alias(c))
        elif c == "password":
            cols.append(F.coalesce(sha256_hex("_pw"), F.col("password")).alias(c))
        else:
            cols.append(F.col(c))
    return ChangeResult(r.select("request_id", "outcome", "customer_id"),
                        {"customers": t.select(*cols)})


def _first_ok_per_key(r: DataFrame, reason: Column, key: str) -> DataFrame:
    """Requests on one key: the earliest whose ``reason`` is ok succeeds and
    removes the row, so later ones on that key are not_found."""
    r = r.withColumn("_reason", reason)
    first = _first_per(r.filter(F.col("_reason") == "ok"), [key])
    r = r.join(first, key, "left")
    return r.withColumn("outcome", F.when((F.col("_reason") == "ok") & ~_is_first(), "not_found")
                        .otherwise(F.col("_reason")))


def _cascade_counts(removed_rentals: DataFrame, payments: DataFrame, key: str) -> DataFrame:
    """Per deleted key: rentals removed and payments of those rentals."""
    pay = (payments.filter(F.col("rental_id").isNotNull())
           .groupBy("rental_id").agg(F.count(F.lit(1)).alias("_np")))
    return (removed_rentals.select(key, "rental_id").join(pay, "rental_id", "left")
            .groupBy(key).agg(F.count(F.lit(1)).alias("removed_rentals"),
                              F.coalesce(F.sum("_np"), F.lit(0)).alias("removed_payments")))


def _resolved(r: DataFrame) -> DataFrame:
    """Decide the requests once, for all tables that follow from them."""
    checkpoint_root(r.sparkSession)  # fail early without a shared work folder
    return r.checkpoint()


def _delete_with_rentals(tables: dict[str, DataFrame], requests: DataFrame, key: str,
                         parent: str, reason_builder) -> ChangeResult:
    r = _with_flag(requests, tables[parent].select(key), key, "_exists")
    r = reason_builder(r)
    r = _resolved(_first_ok_per_key(r, F.col("_reason0"), key))
    deleted = r.filter(F.col("outcome") == "ok").select(key).distinct()
    rentals, payments = tables["rentals"], tables["payments"]
    removed = rentals.filter(F.col(key).isNotNull()).join(deleted, key, "left_semi")
    counts = _cascade_counts(removed, payments, key)
    out = (r.join(counts, key, "left")
           .select("request_id", "outcome",
                   F.when(F.col("outcome") == "ok", F.coalesce("removed_rentals", F.lit(0)))
                   .otherwise(0).cast("bigint").alias("removed_rentals"),
                   F.when(F.col("outcome") == "ok", F.coalesce("removed_payments", F.lit(0)))
                   .otherwise(0).cast("bigint").alias("removed_payments")))
    new_parent = tables[parent].join(deleted, key, "left_anti")
    kept_rentals = rentals.join(deleted, key, "left_anti")
    gone = removed.select("rental_id")
    kept_payments = payments.join(gone, "rental_id", "left_anti")
    return ChangeResult(out, {parent: new_parent, "rentals": kept_rentals,
                              "payments": kept_payments})


def delete_customers(tables: dict[str, DataFrame], requests: DataFrame) -> ChangeResult:
    """Delete customers with their rentals and those rentals' payments,
    unless they have an ongoing rental or any loyalty rows."""
    active = tables["rentals"].filter(ci_equals("status", "Ongoing")).select("customer_id")
    loyal = tables["customer_points"].select("customer_id").unionByName(
        tables["reward_history"].select("customer_id"))

    def reasons(r):
        r = _with_flag(r, active, "customer_id", "_active")
        r = _with_flag(r, loyal, "customer_id", "_loyal")
        return r.withColumn("_reason0", F.when(~F.col("_exists"), "not_found")
                            .when(F.col("_active"), "has_active_rentals")
                            .when(F.col("_loyal"), "has_loyalty_rows").otherwise("ok"))
    return _delete_with_rentals(tables, requests, "customer_id", "customers", reasons)


# ---------------------------------------------------------------------- cars

def _car_values(r: DataFrame) -> DataFrame:
    """Parse the typed car form: year, price rounded to cents (half away from
    zero) and status in its declared spelling; flags for each bad value."""
    price_num = F.col("price_per_day").rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    price = F.round(F.expr("try_cast(price_per_day AS DECIMAL(38, 18))"), 2)
    price_ok = price_num & F.coalesce(F.abs(price) <= F.lit(99999999.99).cast("decimal(10,2)"),
                                      F.lit(False))
    status = F.lit(None).cast("string")
    for s in reversed(schemas.CAR_STATUSES):
        status = F.when(F.lower("status") == s.lower(), F.lit(s)).otherwise(status)
    return (r.withColumn("_year", parse_whole_number("year"))
             .withColumn("_price", F.when(price_ok, price.cast(MONEY)))
             .withColumn("_status", status)
             .withColumn("_bad_year", F.col("year").isNotNull() & F.col("_year").isNull())
             .withColumn("_bad_price", F.col("price_per_day").isNotNull() & F.col("_price").isNull())
             .withColumn("_bad_status", F.col("status").isNotNull() & F.col("_status").isNull()))


CAR_FIELDS = ["model", "make", "year", "registration_number", "price_per_day", "status"]


def add_cars(cars: DataFrame, requests: DataFrame) -> ChangeResult:
    """Append cars from the admin form; reject incomplete requests, bad
    values and registrations in use (ignoring case)."""
    r = _car_values(requests).withColumn("_rkey", F.lower("registration_number"))
    missing = F.lit(False)
    for f in CAR_FIELDS:
        missing = missing | F.col(f).isNull()
    invalid = F.col("_bad_year") | F.col("_bad_price") | F.col("_bad_status")
    r = r.withColumn("_missing", missing).withColumn("_invalid", invalid)
    r = _with_flag(r, cars.select(F.lower("registration_number").alias("_rkey")), "_rkey", "_taken")
    first = _first_per(r.filter(~F.col("_missing") & ~F.col("_invalid") & ~F.col("_taken")),
                       ["_rkey"])
    r = r.join(first, "_rkey", "left")
    outcome = (F.when(F.col("_missing"), "missing_fields")
               .when(F.col("_invalid"), "invalid_value")
               .when(F.col("_taken") | ~_is_first(), "duplicate_registration")
               .otherwise("ok"))
    r = r.withColumn("outcome", outcome)
    r = _number_ok(r, F.col("outcome") == "ok", max_id(cars, "car_id"), "new_id")
    new = r.filter(F.col("outcome") == "ok").select(
        F.col("new_id").alias("car_id"), "model", "make", F.col("_year").alias("year"),
        "registration_number", F.col("_status").alias("status"),
        F.col("_price").alias("price_per_day"))
    return ChangeResult(r.select("request_id", "outcome", F.col("new_id").alias("car_id")),
                        {"cars": cars.unionByName(new.select(*cars.columns))})


def update_cars(cars: DataFrame, requests: DataFrame) -> ChangeResult:
    """Overwrite all six attributes of existing cars, nulls included.

    A registration held by another car before the batch, or claimed by an
    earlier successful edit of another car, is a duplicate. Rentals keep
    their recorded cost.
    """
    r = _with_flag(_car_values(requests), cars.select("car_id"), "car_id", "_exists")
    r = r.withColumn("_rkey", F.lower("registration_number"))
    r = _held_by_other(r, cars, "car_id", F.lower("registration_number"), "_rkey")
    invalid = F.col("_bad_year") | F.col("_bad_price") | F.col("_bad_status")
    r = r.withColumn("_invalid", invalid)
    cand = F.col("_exists") & ~F.col("_invalid") & ~F.col("_held")
    r = _first_claimant(r, cand, "_rkey", "car_id")
    dup = F.col("_rkey").isNotNull() & (F.col("_held") | (F.col("_claimant") != F.col("car_id")))
    outcome = (F.when(~F.col("_exists"), "not_found")
               .when(F.col("_invalid"), "invalid_value")
               .when(dup, "duplicate_registration")
               .otherwise("ok"))
    r = r.withColumn("outcome", outcome)
    edits = (r.filter(F.col("outcome") == "ok").groupBy("car_id")
             .agg(F.max_by(F.struct(
                 F.col("model"), F.col("make"), F.col("_year").alias("year"),
                 F.col("registration_number"), F.col("_status").alias("status"),
                 F.col("_price").alias("price_per_day")), _order_struct()).alias("_last")))
    t = cars.join(edits, "car_id", "left")
    hit = F.col("_last").isNotNull()
    cols = [F.col("car_id")] + [F.when(hit, F.col("_last")[c]).otherwise(F.col(c)).alias(c)
                                for c in cars.columns if c != "car_id"]
    return ChangeResult(r.select("request_id", "outcome", "car_id"), {"cars": t.select(*cols)})


def delete_cars(tables: dict[str, DataFrame], requests: DataFrame) -> ChangeResult:
    """Delete cars with all their rentals, even ongoing ones, and those
    rentals' payments. There is no guard."""
    def reasons(r):
        return r.withColumn("_reason0", F.when(~F.col("_exists"), "not_found").otherwise("ok"))
    return _delete_with_rentals(tables, requests, "car_id", "cars", reasons)


def insert_ignore(cars: DataFrame, rows: DataFrame) -> ChangeResult:
    """Idempotent bulk load keyed by registration (ignoring case).

    A row is skipped when its registration exists or an earlier row of the
    batch has it; null registrations never collide. Values are not
    validated: a year or price that does not parse is stored as null.
    """
    r = rows.withColumn("_rkey", F.lower("registration_number"))
    r = _with_flag(r, cars.select(F.lower("registration_number").alias("_rkey")), "_rkey", "_taken")
    first = _first_per(r.filter(F.col("_rkey").isNotNull() & ~F.col("_taken")), ["_rkey"])
    r = r.join(first, "_rkey", "left")
    inserted = F.col("_rkey").isNull() | (~F.col("_taken") & _is_first())
    r = r.withColumn("inserted", inserted)
    r = _number_ok(r, F.col("inserted"), max_id(cars, "car_id"), "new_car_id")
    new = r.filter("inserted").select(
        F.col("new_car_id").alias("car_id"), "model", "make",
        F.expr("try_cast(year AS INT)").alias("year"), "registration_number", "status",
        F.expr("try_cast(price_per_day AS DECIMAL(10, 2))").alias("price_per_day"))
    return ChangeResult(r.select("request_id", "inserted", "new_car_id"),
                        {"cars": cars.unionByName(new.select(*cars.columns))})


# ------------------------------------------------------------------- rentals

def quote_rentals(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Price booking requests without changing anything: days times the daily
    price, exact. Zero and negative spans give zero and negative costs."""
    q = booking_checks(requests).join(cars.select("car_id", "price_per_day"), "car_id")
    cost = F.col("price_per_day") * F.col("days").cast(T.DecimalType(10, 0))
    return q.select("request_id", "car_id", F.col("days").cast("int"), "price_per_day",
                    cost.cast(T.DecimalType(21, 2)).alias("total_cost"))


def book_rentals(tables: dict[str, DataFrame], requests: DataFrame,
                 policy: str = "strict") -> ChangeResult:
    """Apply booking requests: the first valid request for each available car
    becomes an Ongoing rental priced at days times the daily price, and the
    car becomes Rented.

    Checks, in order: missing_fields, invalid_date, invalid_range (only under
    the ``strict`` policy; ``checkout`` accepts zero or negative days),
    car_not_found, car_unavailable, no_price, cost_overflow,
    customer_not_found. The car check precedes the others, so every valid
    request after a car's winner is car_unavailable.
    """
    cars, customers, rentals = tables["cars"], tables["customers"], tables["rentals"]
    r = booking_checks(requests, policy)
    car = cars.select("car_id", F.col("status").alias("_car_status"),
                      F.col("price_per_day").alias("_price"), F.lit(True).alias("_car"))
    r = r.join(car, "car_id", "left")
    r = _with_flag(r, customers.select("customer_id"), "customer_id", "_customer")
    cost = F.col("_price") * F.col("days").cast(T.DecimalType(10, 0))
    r = r.withColumn("_cost", cost)
    valid = (F.col("check") == "ok") & F.col("_car").isNotNull()
    free = F.coalesce(ci_equals("_car_status", "Available"), F.lit(False))
    overflow = F.coalesce(F.col("_cost") >= COST_LIMIT, F.lit(False))
    wins = valid & free & F.col("_price").isNotNull() & ~overflow & F.col("_customer")
    r = with_first(r, wins, "car_id", "_winner")
    after = F.coalesce(_order_struct() > F.col("_winner"), F.lit(False))
    outcome = (F.when(F.col("check") != "ok", F.col("check"))
               .when(F.col("_car").isNull(), "car_not_found")
               .when(~free | after, "car_unavailable")
               .when(F.col("_price").isNull(), "no_price")
               .when(overflow, "cost_overflow")
               .when(~F.col("_customer"), "customer_not_found")
               .otherwise("ok"))
    r = r.withColumn("outcome", outcome)
    r = _number_ok(r, F.col("outcome") == "ok", max_id(rentals, "rental_id"), "new_id")
    ok = r.filter(F.col("outcome") == "ok")
    new = ok.select(F.col("new_id").alias("rental_id"), "customer_id", "car_id",
                    F.col("start").alias("start_date"), F.col("end").alias("end_date"),
                    F.col("_cost").cast(MONEY).alias("total_cost"),
                    F.lit("Ongoing").alias("status"))
    booked = ok.select("car_id").distinct().withColumn("_booked", F.lit(True))
    new_cars = (cars.join(booked, "car_id", "left")
                .withColumn("status", F.when(F.col("_booked"), "Rented").otherwise(F.col("status")))
                .select(*cars.columns))
    outcomes = r.select("request_id", "outcome", F.col("new_id").alias("rental_id"),
                        F.when(F.col("outcome") == "ok", F.col("_cost")).cast(MONEY)
                        .alias("total_cost"))
    return ChangeResult(outcomes, {"rentals": rentals.unionByName(new.select(*rentals.columns)),
                                   "cars": new_cars})


def resolve_open_rentals(requests: DataFrame, rentals: DataFrame, cars: DataFrame) -> DataFrame:
    """Closing requests with the rental they name: ``_eligible`` when it
    exists, is Ongoing, its car exists and any given customer_id owns it;
    the rental's owner, car and cost come along as ``_owner``, ``_car_id``
    and ``_cost``."""
    return _resolve_open({"rentals": rentals, "cars": cars}, requests)


def _resolve_open(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Closing requests with their rental: eligible when the rental exists, is
    Ongoing, its car exists and any given customer_id owns it."""
    rent = tables["rentals"].select("rental_id", F.col("customer_id").alias("_owner"),
                                    F.col("car_id").alias("_car_id"),
                                    F.col("total_cost").alias("_cost"),
                                    F.col("status").alias("_rstatus"))
    r = requests.join(rent, "rental_id", "left")
    r = _with_flag(r, tables["cars"].select(F.col("car_id").alias("_car_id")), "_car_id", "_car")
    owner_ok = F.col("customer_id").isNull() | (F.col("customer_id") == F.col("_owner"))
    eligible = (F.coalesce(ci_equals("_rstatus", "Ongoing"), F.lit(False)) & F.col("_car")
                & F.coalesce(owner_ok, F.lit(False)))
    return r.withColumn("_eligible", eligible)


def _close(r: DataFrame, reason: Column) -> DataFrame:
    """The earliest eligible request of a rental takes ``reason``; if that is
    ok the rental is closed and later ones are not_found. Ineligible
    requests are not_found."""
    r = r.withColumn("_reason", F.when(F.col("_eligible"), reason).otherwise("not_found"))
    first = _first_per(r.filter(F.col("_eligible")), ["rental_id"])
    r = r.join(first, "rental_id", "left")
    closed_earlier = (F.col("_reason") == "ok") & ~_is_first()
    return r.withColumn("outcome", F.when(closed_earlier, "not_found").otherwise(F.col("_reason")))


def _apply_close(tables: dict[str, DataFrame], ok: DataFrame, status: str) -> dict[str, DataFrame]:
    rentals, cars = tables["rentals"], tables["cars"]
    closed = ok.select("rental_id").distinct().withColumn("_closed", F.lit(True))
    new_rentals = (rentals.join(closed, "rental_id", "left")
                   .withColumn("status", F.when(F.col("_closed"), status)
                               .otherwise(F.col("status")))
                   .select(*rentals.columns))
    freed = ok.select(F.col("_car_id").alias("car_id")).distinct().withColumn("_freed", F.lit(True))
    new_cars = (cars.join(freed, "car_id", "left")
                .withColumn("status", F.when(F.col("_freed"), "Available")
                            .otherwise(F.col("status")))
                .select(*cars.columns))
    return {"rentals": new_rentals, "cars": new_cars}


def cancel_rentals(tables: dict[str, DataFrame], requests: DataFrame) -> ChangeResult:
    """Cancel ongoing rentals and free their cars; the cost is kept and no
    points, fee or refund apply."""
    r = _resolved(_close(_resolve_open(tables, requests), F.lit("ok")))
    ok = r.filter(F.col("outcome") == "ok")
    out = r.select("request_id", "outcome", "rental_id",
                   F.when(F.col("outcome") == "ok", F.col("_car_id")).alias("car_id"))
    return ChangeResult(out, _apply_close(tables, ok, "Cancelled"))


def complete_rentals(tables: dict[str, DataFrame], requests: DataFrame) -> ChangeResult:
    """Complete ongoing rentals, free their cars and credit loyalty points
    once per rental: a ledger row dated at the request and an additive
    upsert of the balance with its tier recomputed."""
    r = _resolve_open(tables, requests)
    r = _with_flag(r, tables["customers"].select(F.col("customer_id").alias("_owner")),
                   "_owner", "_owner_known")
    reason = (F.when(~F.col("_owner_known"), "customer_not_found")
              .when(F.col("_cost").isNull(), "invalid_cost").otherwise("ok"))
    r = _close(r, reason)
    r = r.withColumn("points", F.when(F.col("outcome") == "ok", points_for_cost("_cost")))
    history = tables["reward_history"]
    r = _number_ok(r, F.col("outcome") == "ok", max_id(history, "history_id"), "_hid")
    ok = r.filter(F.col("outcome") == "ok")
    ledger_rows = ok.select(F.col("_hid").alias("history_id"), F.col("_owner").alias("customer_id"),
                            F.col("points").alias("points_earned"),
                            F.lit("RENTAL").alias("transaction_type"),
                            F.lit(COMPLETION_NOTE).alias("description"),
                            F.col("ts").alias("created_at"))
    changed = _apply_close(tables, ok, "Completed")
    changed["reward_history"] = history.unionByName(ledger_rows.select(*history.columns))
    changed["customer_points"] = loyalty.accrue_points(tables["customer_points"], ledger_rows)
    out = r.select("request_id", "outcome", "rental_id", "points")
    return ChangeResult(out, changed)


def assign_new_ids(table: DataFrame, id_col: str, rows: DataFrame) -> DataFrame:
    """Ids for new rows: the table's largest id plus each row's position in
    (ts, request_id) order."""
    r = _number_ok(rows, F.lit(True), max_id(table, id_col), "new_id")
    return r.select("request_id", "new_id")

