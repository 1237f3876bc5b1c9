"""The replay of all logs against a model that applies one request at a time,
on stored tables and on made-up requests that hang on one another."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from rentlane import schemas
from rentlane.operators.replay import ACTIONS, _Replay, in_order, replay_requests
from rentlane.plans import changes
from rentlane.sources.store import read_back

from .conftest import data_dir
from .replay_model import LOGS, replay
from .sequential_model import rows

TABLES = ["cars", "customers", "rentals", "payments", "customer_points", "reward_history"]


def check(outcomes, table, want, shop):
    got = {(r.log, r.request_id): (r.outcome, r.id) for r in outcomes.collect()}
    assert {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v} == {} and len(got) == len(want)
    for name, expected in (("cars", shop.cars), ("customers", shop.customers), ("rentals", shop.rentals)):
        key = schemas.PRIMARY_KEY[name]
        stored = table(name)
        found, columns = {r[key]: r.asDict() for r in stored.collect()}, stored.columns
        assert found == {i: {c: r.get(c) for c in columns} for i, r in expected.items()}
    assert sorted(r.payment_id for r in table("payments").collect()) == sorted(p["payment_id"] for p in shop.payments)
    ledger = lambda r: (r["history_id"], r["customer_id"], r["points_earned"])
    assert sorted(map(ledger, table("reward_history").collect()), key=str) == sorted(map(ledger, shop.ledger), key=str)
    assert {r.customer_id: r.points for r in table("customer_points").collect()} == {i: r["points"] for i, r in shop.points.items()}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_stored_logs(spark, scratch_dir, dataset):
    folder, out = data_dir(dataset), os.path.join(scratch_dir, f"replay-{dataset}")
    want, shop = replay({t: rows(folder, t) for t in TABLES}, {log: rows(folder, log) for log in LOGS})
    check(changes.replay_requests(spark, folder, out), lambda name: read_back(spark, out, name), want, shop)


def test_requests_that_hang_on_one_another(spark):
    """Few cars, accounts and emails, so that most requests meet earlier ones."""
    pick = random.Random(1)
    day = lambda n: f"2025-07-{n:02d}"
    tables = {
        "cars": [dict(car_id=i, model="m", make="k", year=2020, registration_number=f"R{i}", status=pick.choice(["Available", "Rented"]),
                      price_per_day=Decimal("150.00")) for i in (1, 2, 3)],
        "customers": [dict(customer_id=i, first_name="a", last_name="b", email=f"e{i}", password="x", phone="1", address="s",
                           created_at=None) for i in (1, 2, 3)],
        "rentals": [dict(rental_id=i, customer_id=pick.choice([1, 2, 9]), car_id=pick.choice([1, 2, 3, 8]), start_date=dt.date(2025, 1, 1),
                         end_date=dt.date(2025, 1, 3), total_cost=Decimal("300.00"), status=pick.choice(["Ongoing", "Completed"])) for i in range(1, 7)],
        "payments": [dict(payment_id=i, rental_id=i, amount=Decimal("1.00"), payment_date=None, payment_method=None) for i in range(1, 7)],
        "customer_points": [], "reward_history": []}
    logs = {log: [] for log in LOGS}
    for n in range(1, 130):
        log = pick.choice(LOGS)
        q = dict.fromkeys(schemas.LOGS[log].fieldNames()) | {
            "request_id": n, "ts": dt.datetime(2025, 7, 1) + dt.timedelta(minutes=pick.randint(0, 90)), "action": pick.choice([*ACTIONS[log], *ACTIONS[log][:2]])}
        made = lambda first: pick.choice([1, 2, 3, first + pick.randint(1, max(n - 1, 1))])
        if log == "car_requests":
            q |= {"car_id": made(3), "model": "m", "make": "k", "year": "2021", "registration_number": f"r{pick.randint(1, 6)}",
                  "price_per_day": pick.choice(["10", "120.5"]), "status": pick.choice(["available", "Available", "Rented"])}
        elif log == "customer_requests":
            q |= {"customer_id": made(3), "first_name": "c", "last_name": "d", "email": f"E{pick.randint(1, 6)}", "phone": "2", "address": "t",
                  "password": pick.choice(["", "p"])}
        else:
            books = [b["request_id"] for b in logs[log] if b["action"] == "book"] or [1]
            q |= {"customer_id": pick.choice([1, 2, 3, made(3)]), "car_id": made(3), "rental_id": pick.choice([pick.randint(1, 7), 6 + pick.choice(books)]),
                  "start_date": day(pick.randint(1, 9)), "end_date": day(pick.randint(8, 20))}
            if q["action"] != "book" and pick.random() < 0.7:
                q["customer_id"] = None
        logs[log].append(q)
    want, shop = replay(tables, logs)
    assert sum(o == "ok" for o, _ in want.values()) > 20
    frame = lambda data, schema: spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in data], schema)
    result = replay_requests({t: frame(d, schemas.STORED[t]) for t, d in tables.items()}, {log: frame(d, schemas.LOGS[log]) for log, d in logs.items()})
    check(result.outcomes, result.tables.get, want, shop)


def test_only_fields_that_the_replay_reads_are_shuffled(spark):
    logs = {log: spark.createDataFrame([], schemas.LOGS[log]) for log in LOGS}
    found = in_order(logs).schema
    assert found.fieldNames() == ["ts", "log", "request_id", "action", *logs, "pos"]
    assert found["rental_requests"].dataType.fieldNames() == ["rental_id", "customer_id", "car_id", "start_date", "end_date"]


def _frames(spark, tables, logs):
    frame = lambda data, schema: spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in data], schema)
    return ({t: frame(tables.get(t, []), schemas.STORED[t]) for t in TABLES}, {log: frame(logs.get(log, []), schemas.LOGS[log]) for log in LOGS})


def test_odd_rentals_of_a_deleted_car(spark):
    """A payment stays as long as any rental with its id does."""
    rental = lambda i, car: dict(rental_id=i, car_id=car, customer_id=1, status="Completed")
    result = replay_requests(*_frames(spark, {
        "cars": [dict(car_id=i, registration_number=f"R{i}", status="Available") for i in (1, 2)],
        "rentals": [rental(1, 1), rental(1, 2), rental(2, 1), rental(3, None), rental(None, 1)],
        "payments": [dict(payment_id=10 + (i or 0), rental_id=i) for i in (1, 2, 3, 4, None)]},
        {"car_requests": [dict(request_id=7, ts=dt.datetime(2025, 7, 1), action="delete", car_id=1)]}))
    assert [tuple(r) for r in result.outcomes.collect()] == [("car_requests", 7, "ok", 1)]
    assert sorted((r.rental_id, r.car_id or 0) for r in result.tables["rentals"].collect()) == [(1, 2), (3, 0)]
    assert sorted(r.payment_id for r in result.tables["payments"].collect()) == [10, 11, 13, 14]


def test_the_last_turn_is_not_repeated_for_the_new_tables(spark, monkeypatch):
    calls = []
    for name in ("turn", "closings"):
        step = getattr(_Replay, name)
        monkeypatch.setattr(_Replay, name, lambda *a, name=name, step=step: (calls.append(name), step(*a))[1])
    result = replay_requests(*_frames(spark, {}, {"rental_requests": [dict(request_id=1, ts=dt.datetime(2025, 7, 1), action="cancel", rental_id=1)]}))
    assert [r.outcome for r in result.outcomes.collect()] == ["not_found"]
    assert calls.count("closings") == calls.count("turn")
