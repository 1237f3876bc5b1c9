"""Form rules of the request logs on small hand-built requests."""

from __future__ import annotations

import datetime as dt

from rentlane.functions.expr import sha256_hex
from rentlane.operators.quality import validate_bookings, validate_cars, validate_customers
from rentlane.operators.signins import match_credentials

CUSTOMER = ("request_id long, action string, first_name string, last_name string, email string, "
            "phone string, address string, password string")


def test_password_and_contact_rules(spark):
    # Made-up sign-up requests for the test.
    rows = [(1, "register", "Ana", "Lopez", "ana@example.com", "(612) 555-0961", "1 Main St",
             "Ab1!xy"),
            (2, "register", "Ana", "Lopez", "ana@example.com", "5550961", "1 Main St", "Ab1!x"),
            (3, "register", "Ana", "Lopez", "Ana@Example.com", "6125550961", "1 Main St",
             "Ab1?xy"),
            (4, "update", "Ana", "", "ana@example.c", "+1 612 555 0961", None, ""),
            (5, "delete", None, None, None, None, None, None)]
    got = {r.request_id: r.violations for r in
           validate_customers(spark.createDataFrame(rows, CUSTOMER)).collect()}
    assert got[1] == []
    assert got[2] == ["password_rule", "phone_format"]
    assert got[3] == ["email_format", "password_rule"]
    assert got[4] == ["email_format", "missing:address", "missing:last_name", "phone_format"]
    assert 5 not in got


def test_car_form_rules(spark):
    rows = [(1, "add", "Pika", "Wendale", "2020", "R1", "15", "Available"),
            (2, "add", "  ", None, "20x4", "R2", "12.345", "Broken"),
            (3, "update", "Pika", "", "1899", "", "-40.00", "available"),
            (4, "update", None, "W", "2099", "R4", "15.5", "Under Maintenance")]
    df = spark.createDataFrame(rows, "request_id long, action string, model string, make string, "
                                     "year string, registration_number string, "
                                     "price_per_day string, status string")
    got = {r.request_id: r.violations for r in validate_cars(df).collect()}
    assert got[1] == [] and got[4] == []
    assert got[2] == ["no_name", "price", "status", "year_range"]
    assert got[3] == ["missing:registration_number", "price", "status", "year_range"]


def test_booking_checks(spark):
    rows = [(1, "book", 1, 1, "2024-1-5", "2024-1-6"), (2, "book", 1, 1, "2024-02-30", "2024-03-02"),
            (3, "book", 1, 1, "2024-03-02", "2024-03-02"), (4, "book", None, 1, "2024-1-5", "x"),
            (5, "Book", 1, 1, "2024-1-5", "2024-1-6")]
    df = spark.createDataFrame(rows, "request_id long, action string, customer_id long, "
                                     "car_id long, start_date string, end_date string")
    got = {r.request_id: (r.outcome, r.days) for r in validate_bookings(df).collect()}
    assert got == {1: ("ok", 1), 2: ("invalid_date", None), 3: ("invalid_range", 0),
                   4: ("missing_fields", None)}


def test_bookings_before_the_given_day_are_refused(spark):
    rows = [(1, "2025-06-10", "2025-06-12"), (2, "2025-06-09", "2025-06-12"),
            (3, "2025-06-12", "2025-06-10"), (4, "2025-06-12", "2025-06-01"), (5, "2025-06-31", "2025-07-01")]
    requests = spark.createDataFrame([(i, "book", 1, 1, a, b) for i, a, b in rows],
                                     "request_id long, action string, customer_id long, car_id long, "
                                     "start_date string, end_date string")

    def outcomes(**options):
        got = validate_bookings(requests, **options).orderBy("request_id").collect()
        return [r.outcome for r in got]

    today = dt.date(2025, 6, 10)
    assert outcomes() == ["ok", "ok", "invalid_range", "invalid_range", "invalid_date"]
    assert outcomes(as_of=today) == ["ok", "past_date", "invalid_range", "past_date", "invalid_date"]
    assert outcomes(as_of=today, policy="checkout") == ["ok", "past_date", "ok", "past_date", "invalid_date"]


def test_admins_sign_in_with_their_username(spark):
    # Made-up accounts and passwords for the test.
    admins = spark.createDataFrame([(1, "Desk", "open-1"), (2, "garage", "open-2"), (3, None, "open-3")],
                                   "admin_id long, username string, password string") \
        .withColumn("password", sha256_hex("password"))
    attempts = spark.createDataFrame([(1, "desk", "open-1"), (2, "desk", "open-2"), (3, None, "open-3"),
                                      (4, "garage ", "open-2")], "attempt_id long, login string, password string")
    got = match_credentials(attempts, admins, "username", "admin_id").collect()
    assert {tuple(r) for r in got} == {(1, 1, True), (2, None, False), (3, None, False), (4, None, False)}
