"""Raw rows, merged accounts and the sign-in audit: written tables and cases
that the stored tables lack."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentlane.functions.expr import parse_money, parse_whole_number
from rentlane.operators.accounts import merge_duplicate_customers
from rentlane.operators.signins import signin_audit
from rentlane.plans import changes, quality
from rentlane.sources.store import read_back
from rentlane.sources.tables import read_requests, scan_table

from .conftest import data_dir


def test_typed_numbers(spark):
    cases = [("12", 12, "12.00"), ("+7", 7, "7.00"), ("-2147483648", -2**31, None), ("2147483648", None, None), ("", None, None),
             (" 5", None, None), ("5 ", None, None), ("5\n", None, None), ("1.005", None, "1.01"), ("-1.005", None, "-1.01"),
             ("1.00499999999999999999999999", None, "1.00"), ("99999999.994", None, "99999999.99"), ("99999999.995", None, None),
             ("5.", None, None), (".5", None, None), ("1e3", None, None), ("٣", None, None), ("0" * 60 + "8", 8, "8.00"),
             ("9" * 60, None, None), ("20x4", None, None), (None, None, None)]
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, v string")
    got = rows.orderBy("i").select(parse_whole_number("v"), parse_money("v")).collect()
    assert [tuple(r) for r in got] == [(n, m and Decimal(m)) for _, n, m in cases]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_raw_rows_are_typed_or_set_aside_whole(spark, scratch_dir, dataset):
    folder, out = data_dir(dataset), os.path.join(scratch_dir, f"raw-{dataset}")
    bad = Counter((r.table_name, r.row_id) for r in quality.load_raw_tables(spark, folder, out).collect())
    for name, log, actions in (("cars", "car_requests", ["add", "update"]), ("rentals", "rental_requests", ["book"])):
        raw = {r.request_id: r for r in read_requests(spark, folder, log).where(F.col("action").isin(*actions)).collect()}
        aside = {r.request_id: r for r in read_back(spark, f"{out}/quarantine", name).collect()}
        typed = {r.request_id: r for r in read_back(spark, f"{out}/typed", name).collect()}
        assert set(aside) == {i for t, i in bad if t == name} and set(typed) == set(raw) - set(aside)
        for i, r in aside.items():
            assert tuple(r)[:-1] == tuple(raw[i]) and len(r.bad) == bad[name, i]
    for i, r in typed.items():
        assert (str(r.start_date) if r.start_date else None) == (raw[i].start_date and "-".join(
            x.zfill(2) for x in raw[i].start_date.split("-")))


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_merging_loses_nothing(spark, scratch_dir, dataset):
    folder, out = data_dir(dataset), os.path.join(scratch_dir, f"merge-{dataset}")
    names = ["customers", "rentals", "customer_points", "reward_history"]
    merged = {r.customer_id: r for r in changes.merge_duplicate_customers(spark, folder, out).collect()}
    before = {n: scan_table(spark, folder, n) for n in names}
    after = {n: read_back(spark, out, n) for n in names}
    assert merged and merge_duplicate_customers(after).outcomes.count() == 0
    assert after["customers"].count() == before["customers"].count() - sum(r.merged for r in merged.values())
    for name, key in (("rentals", "rental_id"), ("reward_history", "history_id")):
        rest = lambda df: Counter(tuple(r) for r in df.drop("customer_id").collect())
        assert rest(before[name]) == rest(after[name])
        gone = before["customers"].join(after["customers"], "customer_id", "left_anti")
        assert after[name].join(gone, "customer_id", "left_semi").count() == 0
    total = lambda df: df.agg(F.sum("points")).first()[0]
    assert total(before["customer_points"]) == total(after["customer_points"])
    held = {r.customer_id: r for r in after["customer_points"].collect()}
    for i, r in merged.items():
        assert i not in held and r.points == 0 or (held[i].points, held[i].tier) == (r.points, r.tier)


def test_audit_of_a_busy_login(spark):
    """Made-up attempts; one login has a third of them, with equal times."""
    pick = random.Random(6)
    digest = lambda p: hashlib.sha256(p.encode()).hexdigest()
    customers = spark.createDataFrame([(1, "Ann@x.org", digest("a")), (2, "ann@x.org", digest("a")), (3, "ops", digest("root")),
                                       (4, "bo@x.org", digest("b"))], "customer_id long, email string, password string")
    admins = spark.createDataFrame([(9, "Ops", digest("root")), (8, "bo@x.org", digest("z"))], "admin_id long, username string, password string")
    logins = ["ops"] * 4 + ["ANN@x.org", "ann@x.org ", "bo@x.org", "who", None, "", " ops"]
    attempts = [(i, pick.randint(0, 300), pick.choice(logins), pick.choice(["a", "b", "root", "z", "", None])) for i in range(3000)]
    table = spark.createDataFrame(attempts, "attempt_id long, ts long, login string, password string")
    known = {("ops", "root"): ("admin", 9), ("ann@x.org", "a"): ("customer", 1), ("bo@x.org", "b"): ("customer", 4), ("bo@x.org", "z"): ("admin", 8)}
    failures, want = Counter(), set()
    for i, _, login, password in sorted(attempts, key=lambda a: (a[1], a[0])):
        key = None if login is None else login.strip(" ").lower()
        found = known.get((login and login.lower(), password))
        if found:
            want.add((i, key, *found, failures.pop(key, 0)))
        else:
            failures[key] += 1
    assert {tuple(r) for r in signin_audit(table.repartition(6), customers, admins).collect()} == want
