"""Per-customer operators and chart packing against direct computation."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rentlane.operators import listings, reports
from rentlane.sources.tables import scan_table

from .conftest import data_dir


def test_per_customer_rental_lists_partition_the_joined_rentals(spark):
    folder = data_dir("odd")
    rentals, cars = scan_table(spark, folder, "rentals"), scan_table(spark, folder, "cars")
    ids = spark.createDataFrame([(c,) for c in range(1, 200)], "customer_id long")
    active = {r.rental_id for r in listings.customer_active_rentals(rentals, cars, ids).collect()}
    past = {r.rental_id for r in listings.customer_past_rentals(rentals, cars, ids).collect()}
    car_ids = {r["car_id"] for r in pq.read_table(f"{folder}/cars.parquet").to_pylist()}
    want_active, want_past = set(), set()
    for r in pq.read_table(f"{folder}/rentals.parquet").to_pylist():
        if r["customer_id"] is None or not 1 <= r["customer_id"] < 200:
            continue
        if r["car_id"] not in car_ids or r["status"] is None:
            continue
        (want_active if r["status"].lower() == "ongoing" else want_past).add(r["rental_id"])
    assert active == want_active and past == want_past


def test_profiles_never_carry_the_password(spark):
    customers = scan_table(spark, data_dir("odd"), "customers")
    out = listings.customer_profiles(customers)
    assert "password" not in out.columns
    assert out.count() == customers.count()


def test_chart_series_keeps_pairs_aligned_and_empty_gives_empty_arrays(spark):
    df = spark.createDataFrame([(2, "b", 20.0), (1, "a", 10.0), (3, None, None)],
                               "o int, label string, value double")
    row = reports.chart_series("x", df, "o", "label", "value").collect()[0]
    assert row.labels == ["a", "b", None] and row.data == [10.0, 20.0, None]
    empty = reports.chart_series("x", df.filter(F.lit(False)), "o", "label", "value").collect()[0]
    assert empty.labels == [] and empty.data == []
