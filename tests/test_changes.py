"""Bulk change jobs against the sequential model, outcomes and new tables."""

from __future__ import annotations

import os

import pytest

from rentlane.plans import changes
from rentlane.sources.store import read_back

from . import sequential_model as model
from .conftest import data_dir

DATASETS = ["odd", "sf0.01"]


def _out(scratch_dir, name, dataset):
    return os.path.join(scratch_dir, f"{name}-{dataset}")


def _by_id(df, *cols):
    return {r[0]: tuple(r[1:]) for r in df.select(*cols).collect()}


@pytest.mark.parametrize("dataset", DATASETS)
def test_book_rentals(spark, scratch_dir, dataset):
    folder = data_dir(dataset)
    out_root = _out(scratch_dir, "book", dataset)
    got = _by_id(changes.book_rentals(spark, folder, out_root),
                 "request_id", "outcome", "rental_id", "total_cost")
    want, cars, new = model.book(folder)
    assert got == want
    statuses = _by_id(read_back(spark, out_root, "cars"), "car_id", "status")
    assert statuses == {k: (v["status"],) for k, v in cars.items()}
    rentals = read_back(spark, out_root, "rentals")
    added = {r[0]: tuple(r) for r in rentals.filter(rentals.status == "Ongoing").collect()}
    for row in new:
        assert added[row[0]] == row


@pytest.mark.parametrize("dataset", DATASETS)
def test_complete_rentals(spark, scratch_dir, dataset):
    folder = data_dir(dataset)
    out_root = _out(scratch_dir, "complete", dataset)
    got = _by_id(changes.complete_rentals(spark, folder, out_root),
                 "request_id", "outcome", "points")
    want, rentals, cars, earned = model.complete(folder)
    assert got == want
    assert _by_id(read_back(spark, out_root, "rentals"), "rental_id", "status") == \
        {k: (v["status"],) for k, v in rentals.items()}
    assert _by_id(read_back(spark, out_root, "cars"), "car_id", "status") == \
        {k: (v["status"],) for k, v in cars.items()}
    opening = {r["customer_id"]: r["points"] for r in model.rows(folder, "customer_points")}
    balances = _by_id(read_back(spark, out_root, "customer_points"), "customer_id", "points", "tier")
    for cid, pts in earned.items():
        total = (opening.get(cid) or 0) + pts
        tier = "Gold" if total >= 1000 else "Silver" if total >= 500 else "Bronze"
        assert balances[cid] == (total, tier)
    ledger = read_back(spark, out_root, "reward_history")
    assert ledger.count() == len(model.rows(folder, "reward_history")) + \
        sum(1 for v in want.values() if v[0] == "ok")


@pytest.mark.parametrize("dataset", DATASETS)
def test_cancel_rentals(spark, scratch_dir, dataset):
    folder = data_dir(dataset)
    out_root = _out(scratch_dir, "cancel", dataset)
    got = _by_id(changes.cancel_rentals(spark, folder, out_root), "request_id", "outcome", "car_id")
    want, rentals, cars, _ = model.cancel(folder)
    assert got == want
    assert _by_id(read_back(spark, out_root, "rentals"), "rental_id", "status") == \
        {k: (v["status"],) for k, v in rentals.items()}


@pytest.mark.parametrize("dataset", DATASETS)
def test_register_customers(spark, scratch_dir, dataset):
    folder = data_dir(dataset)
    out_root = _out(scratch_dir, "register", dataset)
    got = _by_id(changes.register_customers(spark, folder, out_root),
                 "request_id", "outcome", "customer_id")
    assert got == model.register(folder)
    table = read_back(spark, out_root, "customers")
    assert table.count() == len(model.rows(folder, "customers")) + \
        sum(1 for v in got.values() if v[0] == "ok")


@pytest.mark.parametrize("dataset", DATASETS)
def test_update_customers(spark, scratch_dir, dataset):
    folder = data_dir(dataset)
    out_root = _out(scratch_dir, "update-customers", dataset)
    got = _by_id(changes.update_customers(spark, folder, out_root),
                 "request_id", "outcome", "customer_id")
    want, custs = model.update_customers(folder)
    assert got == want
    table = _by_id(read_back(spark, out_root, "customers"), "customer_id", "email", "password",
                   "phone")
    assert table == {k: (v["email"], v["password"], v["phone"]) for k, v in custs.items()}


@pytest.mark.parametrize("dataset", DATASETS)
def test_delete_customers(spark, scratch_dir, dataset):
    folder = data_dir(dataset)
    out_root = _out(scratch_dir, "delete-customers", dataset)
    got = _by_id(changes.delete_customers(spark, folder, out_root),
                 "request_id", "outcome", "removed_rentals", "removed_payments")
    assert got == model.delete_customers(folder)


@pytest.mark.parametrize("dataset", DATASETS)
def test_add_cars(spark, scratch_dir, dataset):
    folder = data_dir(dataset)
    got = _by_id(changes.add_cars(spark, folder, _out(scratch_dir, "add-cars", dataset)),
                 "request_id", "outcome", "car_id")
    assert got == model.add_cars(folder)


@pytest.mark.parametrize("dataset", DATASETS)
def test_update_cars(spark, scratch_dir, dataset):
    folder = data_dir(dataset)
    out_root = _out(scratch_dir, "update-cars", dataset)
    got = _by_id(changes.update_cars(spark, folder, out_root), "request_id", "outcome", "car_id")
    want, cars = model.update_cars(folder)
    assert got == want
    table = _by_id(read_back(spark, out_root, "cars"), "car_id", "registration_number", "year",
                   "price_per_day", "status")
    assert table == {k: (v["registration_number"], v["year"], v["price_per_day"], v["status"])
                     for k, v in cars.items()}


@pytest.mark.parametrize("dataset", DATASETS)
def test_delete_cars(spark, scratch_dir, dataset):
    folder = data_dir(dataset)
    got = _by_id(changes.delete_cars(spark, folder, _out(scratch_dir, "delete-cars", dataset)),
                 "request_id", "outcome", "removed_rentals", "removed_payments")
    assert got == model.delete_cars(folder)


@pytest.mark.parametrize("dataset", DATASETS)
def test_insert_ignore_is_idempotent(spark, scratch_dir, dataset):
    folder = data_dir(dataset)
    out_root = _out(scratch_dir, "insert-ignore", dataset)
    got = _by_id(changes.insert_ignore(spark, folder, out_root), "request_id", "inserted",
                 "new_car_id")
    assert got == model.insert_ignore(folder)
    # Loading the same batch into the new table inserts nothing with a key.
    from rentlane.operators.changes import insert_ignore
    from rentlane.sources.tables import read_requests
    batch = read_requests(spark, folder, "car_requests", "add")
    again = insert_ignore(read_back(spark, out_root, "cars"), batch).outcomes
    keyed = again.join(batch.filter("registration_number IS NOT NULL").select("request_id"),
                       "request_id")
    assert keyed.filter("inserted").count() == 0
