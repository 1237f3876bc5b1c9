"""Jobs that change tables: each reads the tables and a request log under
``root``, writes the changed tables and the outcomes under a fresh root
(never over an input), and returns the outcomes read back from disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts, changes
from ..operators import replay as replays
from ..session import new_work_dir
from ..sources.store import finish, read_back, write_table, write_typed
from ..sources.tables import read_requests, scan_table


def _tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: scan_table(spark, root, n) for n in names}


def _persist(spark: SparkSession, result: changes.ChangeResult, out_root: str) -> DataFrame:
    for name, df in result.tables.items():
        write_typed(df, out_root, name)
    write_table(result.outcomes, out_root, "outcomes")
    finish(spark, out_root, [*result.tables, "outcomes"])
    return read_back(spark, out_root, "outcomes")


def _run(spark, root, out_root, label, fn, log, action, *names):
    out_root = out_root or new_work_dir(spark, label)
    tables = _tables(spark, root, *names)
    requests = read_requests(spark, root, log, action)
    return _persist(spark, fn(tables, requests), out_root)


def register_customers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run(spark, root, out_root, "register", lambda t, r: changes.register_customers(
        t["customers"], r), "customer_requests", "register", "customers")


def update_customers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run(spark, root, out_root, "update-customers", lambda t, r: changes.update_customers(
        t["customers"], r), "customer_requests", "update", "customers")


def delete_customers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run(spark, root, out_root, "delete-customers", changes.delete_customers,
                "customer_requests", "delete", "customers", "rentals", "payments",
                "customer_points", "reward_history")


def add_cars(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run(spark, root, out_root, "add-cars", lambda t, r: changes.add_cars(t["cars"], r),
                "car_requests", "add", "cars")


def update_cars(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run(spark, root, out_root, "update-cars", lambda t, r: changes.update_cars(t["cars"], r),
                "car_requests", "update", "cars")


def delete_cars(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run(spark, root, out_root, "delete-cars", changes.delete_cars, "car_requests", "delete",
                "cars", "rentals", "payments")


def insert_ignore(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run(spark, root, out_root, "insert-ignore", lambda t, r: changes.insert_ignore(
        t["cars"], r), "car_requests", "add", "cars")


def book_rentals(spark: SparkSession, root: str, out_root: str | None = None,
                 policy: str = "strict") -> DataFrame:
    return _run(spark, root, out_root, "book", lambda t, r: changes.book_rentals(t, r, policy),
                "rental_requests", "book", "cars", "customers", "rentals")


def complete_rentals(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run(spark, root, out_root, "complete", changes.complete_rentals, "rental_requests",
                "complete", "rentals", "cars", "customers", "customer_points", "reward_history")


def cancel_rentals(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run(spark, root, out_root, "cancel", changes.cancel_rentals, "rental_requests",
                "cancel", "rentals", "cars")


def merge_duplicate_customers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Merge accounts that share an email, so that their rentals and points are
    together again."""
    tables = _tables(spark, root, "customers", "rentals", "customer_points", "reward_history")
    return _persist(spark, accounts.merge_duplicate_customers(tables), out_root or new_work_dir(spark, "merge-customers"))


def replay_requests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replay all customer, car and rental requests in the order they came, and
    write every stored table as the last one leaves it."""
    tables = _tables(spark, root, "cars", "customers", "rentals", "payments", "customer_points", "reward_history")
    logs = {name: read_requests(spark, root, name) for name in replays.ACTIONS}
    return _persist(spark, replays.replay_requests(tables, logs), out_root or new_work_dir(spark, "replay"))


def quote_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Price every booking request; changes nothing."""
    return changes.quote_rentals(read_requests(spark, root, "rental_requests", "book"),
                                 scan_table(spark, root, "cars"))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for registration requests: largest customer id plus the request's
    position in (ts, request_id) order."""
    return changes.assign_new_ids(scan_table(spark, root, "customers"), "customer_id",
                                  read_requests(spark, root, "customer_requests", "register"))
