"""Small hand-built tables for the boundary rules of the operators."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from rentlane import schemas
from rentlane.functions.expr import like_term, parse_form_date, points_for_cost
from rentlane.operators import catalog, loyalty, reports
from rentlane.operators.overlaps import _held_days, _meeting_others, overlapping_rentals
from rentlane.operators.quality import validate_payments


def _rentals(spark, rows):
    return spark.createDataFrame(rows, schemas.RENTALS)


def test_revenue_counts_every_status_and_no_rentals_gives_zero(spark):
    cars = spark.createDataFrame([], schemas.CARS)
    none = reports.dashboard_kpis(_rentals(spark, []), cars).collect()[0]
    assert none.total_revenue == Decimal("0.00") and none.active_rentals == 0
    two = _rentals(spark, [(1, 1, 1, dt.date(2024, 1, 3), dt.date(2024, 1, 5), Decimal("100.00"),
                            "Completed"),
                           (2, 1, 1, dt.date(2024, 1, 9), dt.date(2024, 1, 10), Decimal("50.00"),
                            "Cancelled")])
    month = reports.monthly_revenue(two).collect()
    assert [(r.month, r.revenue) for r in month] == [("2024-01", Decimal("150.00"))]


def test_latest_twelve_months_with_a_gap(spark):
    rows = []
    for i, (y, m) in enumerate([(2023, k) for k in range(1, 13)] + [(2024, 2), (2024, 3)]):
        rows.append((i, 1, 1, dt.date(y, m, 1), dt.date(y, m, 2), Decimal("1.00"), "Completed"))
    out = reports.monthly_revenue(_rentals(spark, rows)).orderBy("position").collect()
    assert len(out) == 12 and out[0].month == "2024-03" and out[1].month == "2024-02"
    assert "2024-01" not in {r.month for r in out}


def test_points_truncate_toward_zero(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["99.99", "100.00", "199.99", "-150.00"]],
                               "total_cost decimal(10,2)")
    assert [r[0] for r in df.select(points_for_cost("total_cost")).collect()] == [0, 1, 1, -1]


def test_tier_progress_boundaries(spark):
    customers = spark.createDataFrame([(i, "A", "B") for i in range(5)],
                                      "customer_id long, first_name string, last_name string")
    points = spark.createDataFrame([(i, p) for i, p in enumerate([0, 499, 500, 999, 1000])],
                                   "customer_id long, points long")
    got = {r.customer_id: (r.tier, round(r.progress, 6))
           for r in loyalty.loyalty_status(customers, points).collect()}
    assert got == {0: ("Bronze", 0.0), 1: ("Bronze", 99.8), 2: ("Silver", 50.0),
                   3: ("Silver", 99.9), 4: ("Gold", 100.0)}


def test_form_dates(spark):
    df = spark.createDataFrame([(s,) for s in ["2024-1-5", "2024-02-30", "2024", " 2024-01-05",
                                               "05/01/2024", "2024-02-29"]], "s string")
    got = [r[0] for r in df.select(parse_form_date("s")).collect()]
    assert got == [dt.date(2024, 1, 5), None, None, None, None, dt.date(2024, 2, 29)]


def test_card_expiry_normalised(spark):
    df = spark.createDataFrame([(1, "book", "card", "Ana Lopez", "0927", None),
                                (2, "book", "card", "Ana", "1327", None),
                                (3, "book", "card", "Ana", "9/27", None),
                                (4, "book", "upi", None, None, "ana"),
                                (5, "book", "Card", None, None, None)],
                               "request_id long, action string, payment_method string, "
                               "cardholder string, expiry string, upi_id string")
    got = {r.request_id: (r.violations, r.expiry_norm) for r in validate_payments(df).collect()}
    assert got[1] == ([], "09/27")
    assert got[2] == (["expiry_month"], "13/27")
    assert got[3] == (["expiry_month"], "92/7")
    assert got[4] == (["upi"], None)
    assert got[5] == (["method"], None)


def test_fleet_listing_labels_and_half_even_prices(spark):
    cars = spark.createDataFrame(
        [(1, "Pika", "Wendale", 2020, "R1", "Available", Decimal("150.50")),
         (2, None, "Wendale", 0, "", "available", Decimal("151.50")),
         (3, "", "", None, None, None, None)], schemas.CARS)
    got = {r.car_id: tuple(r)[1:] for r in catalog.fleet_listing(cars).collect()}
    assert got[1] == ("Wendale Pika", "2020", "R1", 150, True)
    assert got[2] == ("Wendale", "N/A", "N/A", 152, False)
    assert got[3] == ("Unknown Vehicle", "N/A", "N/A", None, False)


def test_browse_puts_available_first(spark):
    cars = spark.createDataFrame(
        [(1, "A", "Z", 2020, "R1", "Rented", Decimal("50.00")),
         (2, "B", "Z", 2020, "R2", "Available", Decimal("90.00")),
         (3, "C", "z", 2020, "R3", "Available", Decimal("70.00"))], schemas.CARS)
    got = [r.price_per_day for r in catalog.browse_cars(cars, "Z", "price_asc")
           .orderBy("position").collect()]
    assert got == [Decimal("70.00"), Decimal("90.00"), Decimal("50.00")]


def test_search_terms_keep_wildcards_and_ignore_make(spark):
    assert like_term("a_b") == "%a_b%"
    assert like_term("50\\x") == "%50x%"
    cars = spark.createDataFrame([(1, "Rook", "Avail Motors", 2020, "R1", "Rented", None)],
                                 schemas.CARS)
    assert catalog.search_cars(cars, "avail").count() == 0


def test_popular_cars_tie_break_and_null_label(spark):
    cars = spark.createDataFrame([(1, "M", None, 2020, "R1", "Available", None),
                                  (2, "M", "K", 2020, "R2", "Available", None)], schemas.CARS)
    rows = [(i, 1, 1 + i % 2, None, None, None, "Completed") for i in range(4)]
    got = [(r.car_id, r.car, r.rank) for r in
           reports.popular_cars(_rentals(spark, rows), cars).orderBy("rank").collect()]
    assert got == [(1, None, 1), (2, "K M", 2)]


def test_customer_growth_without_signup_column(spark):
    customers = spark.createDataFrame([(1, "a", "b")], "customer_id long, first_name string, "
                                                       "last_name string")
    assert reports.customer_growth(customers).count() == 0


def test_overlaps_counted_for_a_busy_car(spark):
    d = dt.date(2025, 1, 1)
    rows = [(i, 1, 7, d + dt.timedelta(days=i), d + dt.timedelta(days=i + 3), None, "Ongoing")
            for i in range(1, 200)]
    rows.append((500, 1, 7, d, d + dt.timedelta(days=1), None, "Cancelled"))
    rows.append((501, 1, 7, d + dt.timedelta(days=5), d + dt.timedelta(days=5), None, None))
    got = {r.rental_id: (r.overlaps, r.first_conflict)
           for r in overlapping_rentals(_rentals(spark, rows)).collect()}
    brute = {}
    live = [r for r in rows if r[6] != "Cancelled" and r[4] > r[3]]
    for a in live:
        others = [b[0] for b in live if b[0] != a[0] and b[3] < a[4] and b[4] > a[3]]
        if others:
            brute[a[0]] = (len(others), min(others))
    assert got == brute


def test_equal_rentals_of_one_car_all_overlap(spark):
    d = dt.date(2025, 3, 1)
    rows = [(i, 1, 7, d, d + dt.timedelta(days=2), None, None) for i in range(1, 301)]
    rows.append((301, 1, 7, d + dt.timedelta(days=1), d + dt.timedelta(days=900), None, "Ongoing"))
    rows.append((302, 1, 7, d + dt.timedelta(days=900), d + dt.timedelta(days=901), None, "Ongoing"))
    got = {r.rental_id: (r.overlaps, r.first_conflict)
           for r in overlapping_rentals(_rentals(spark, rows)).collect()}
    assert got == {1: (300, 2), 301: (300, 1)} | {i: (300, 1) for i in range(2, 301)}
    assert overlapping_rentals(_rentals(spark, [])).count() == 0


def test_only_rentals_that_meet_another_are_compared(spark):
    """Cars with few rentals, cars with many, days that touch, missing cars and dates."""
    pick = random.Random(3)
    d = dt.date(2025, 1, 1)
    rows = []
    for i in range(1, 400):
        start = pick.randint(0, 300)
        end = d + dt.timedelta(days=start + pick.choice([0, 1, 2, 5, 40]))
        rows.append((i, 1, pick.choice([1, None, *range(2, 60)]), d + dt.timedelta(days=start), pick.choice([end, end, end, None]),
                     None, pick.choice(["Ongoing", "cancelled", None])))
    rows += [rows[0], rows[1]]  # repeated ids count as rentals of their own
    live = [r for r in rows if r[2] and r[4] and r[4] > r[3] and r[6] != "cancelled"]
    want = []
    for i, a in enumerate(live):
        others = [b[0] for j, b in enumerate(live) if j != i and b[2] == a[2] and b[3] < a[4] and b[4] > a[3]]
        if others:
            want.append((a[0], a[2], len(others), min(others)))
    rentals = _rentals(spark, rows)
    assert sorted(r.id for r in _meeting_others(_held_days(rentals)).collect()) == sorted(w[0] for w in want)
    assert 0 < len(want) < len(live)
    assert sorted(map(tuple, overlapping_rentals(rentals).collect())) == sorted(want)
