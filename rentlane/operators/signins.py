"""Reconciling the sign-in log with customer or admin accounts.

Passwords are stored as unsalted lower-case hex SHA-256 digests; an attempt
matches when its login equals an account's login name ignoring case and its
password hashes to that account's digest. Customers sign in with their e-mail,
admins with their username. Joining on the (login, digest)
pair rather than the login alone keeps a login that is guessed at
thousands of times spread over as many join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import sha256_hex
from .sequence import ordinal, running_sum


def with_account(attempts: DataFrame, accounts: DataFrame, key: str = "email",
                 id_col: str = "customer_id") -> DataFrame:
    """``attempts`` plus the matching account's ``id_col`` (smallest if several)."""
    known = (accounts.filter(F.col(key).isNotNull() & F.col("password").isNotNull())
             .groupBy(F.lower(key).alias("_login"), F.lower("password").alias("_digest"))
             .agg(F.min(id_col).alias(id_col)))
    keyed = (attempts.withColumn("_login", F.lower("login"))
             .withColumn("_digest", sha256_hex("password")))
    return keyed.join(known, ["_login", "_digest"], "left").drop("_login", "_digest")


def match_credentials(attempts: DataFrame, accounts: DataFrame, key: str = "email",
                      id_col: str = "customer_id") -> DataFrame:
    """Per attempt: the matching account (smallest id if several) or null.

    For admins, pass their table with ``key="username", id_col="admin_id"``.
    """
    return (with_account(attempts.select("attempt_id", "login", "password"), accounts, key, id_col)
            .select("attempt_id", id_col, F.col(id_col).isNotNull().alias("success")))


def failed_signins(attempts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per login (trimmed, lower case): attempts, failures and the latest
    failure, for logins with at least one failure; ``known`` when the login
    is some customer's e-mail."""
    x = (with_account(attempts.select("ts", "login", "password"), customers)
         .select("ts", F.lower(F.trim("login")).alias("login_key"),
                 F.col("customer_id").isNotNull().alias("success")))
    per = (x.groupBy("login_key")
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.count_if(~F.col("success")).alias("failures"),
                F.max(F.when(~F.col("success"), F.col("ts"))).alias("last_failure"))
           .filter(F.col("failures") > 0))
    known = (customers.select(F.lower(F.trim("email")).alias("login_key"))
             .filter(F.col("login_key").isNotNull()).distinct()
             .withColumn("known", F.lit(True)))
    return (per.join(known, "login_key", "left")
            .select("login_key", "attempts", "failures", "last_failure",
                    F.coalesce("known", F.lit(False)).alias("known")))


def signin_audit(attempts: DataFrame, customers: DataFrame, admins: DataFrame) -> DataFrame:
    """Every successful sign-in with the failures since the one before it.

    An attempt succeeds as an admin's or a customer's; ``role`` is admin if it
    is both. Failures count per ``login_key`` (trimmed, lower case) in order of
    time. Returns ``attempt_id``, ``login_key``, ``role``, ``account_id`` and
    ``failures_before``.

    Failures are summed up in slices of the log, and each success meets the one
    before it by number, so a login may have any share of all attempts.
    """
    order = ["ts", "attempt_id"]
    x = with_account(attempts.select("attempt_id", "ts", "login", "password"), customers)
    x = with_account(x, admins, "username", "admin_id").select(
        *order, F.lower(F.trim("login")).alias("login_key"),
        F.when(F.col("admin_id").isNotNull(), "admin").when(F.col("customer_id").isNotNull(), "customer").alias("role"),
        F.coalesce("admin_id", "customer_id").alias("account_id"))
    x = running_sum(x, F.col("role").isNull().cast("int"), order, ["login_key"], "failures")
    x = ordinal(x.where(F.col("role").isNotNull()), order, ["login_key"], "turn")
    before = x.select("login_key", (F.col("turn") + 1).alias("turn"), F.col("failures").alias("earlier"))
    return x.join(before, ["login_key", "turn"], "left").select(
        "attempt_id", "login_key", "role", F.col("account_id").cast("bigint").alias("account_id"),
        (F.col("failures") - F.coalesce("earlier", F.lit(0))).alias("failures_before"))
