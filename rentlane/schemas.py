"""Declared schemas of the stored tables, the request logs and the FAQ.

Column order is the declared order; jobs read with these schemas so that a
file with extra columns or a different physical type still yields the
declared view. Length limits, NOT NULL columns and enumerations are the
declared constraints that ``conform_tables`` checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _schema(("customer_id", L), ("first_name", S), ("last_name", S),
                    ("email", S), ("password", S), ("phone", S), ("address", S),
                    ("created_at", TS))
ADMINS = _schema(("admin_id", L), ("username", S), ("password", S))
CARS = _schema(("car_id", L), ("model", S), ("make", S), ("year", I),
               ("registration_number", S), ("status", S), ("price_per_day", MONEY))
RENTALS = _schema(("rental_id", L), ("customer_id", L), ("car_id", L),
                  ("start_date", D), ("end_date", D), ("total_cost", MONEY),
                  ("status", S))
PAYMENTS = _schema(("payment_id", L), ("rental_id", L), ("amount", MONEY),
                   ("payment_date", D), ("payment_method", S))
CUSTOMER_POINTS = _schema(("customer_id", L), ("points", L), ("tier", S),
                          ("last_updated", TS))
REWARD_HISTORY = _schema(("history_id", L), ("customer_id", L),
                         ("points_earned", L), ("transaction_type", S),
                         ("description", S), ("created_at", TS))

RENTAL_REQUESTS = _schema(("request_id", L), ("ts", TS), ("action", S),
                          ("customer_id", L), ("car_id", L), ("rental_id", L),
                          ("start_date", S), ("end_date", S),
                          ("payment_method", S), ("cardholder", S),
                          ("expiry", S), ("upi_id", S))
CUSTOMER_REQUESTS = _schema(("request_id", L), ("ts", TS), ("action", S),
                            ("customer_id", L), ("first_name", S),
                            ("last_name", S), ("email", S), ("phone", S),
                            ("address", S), ("password", S))
CAR_REQUESTS = _schema(("request_id", L), ("ts", TS), ("action", S),
                       ("car_id", L), ("model", S), ("make", S), ("year", S),
                       ("registration_number", S), ("price_per_day", S),
                       ("status", S))
SIGNIN_ATTEMPTS = _schema(("attempt_id", L), ("ts", TS), ("login", S),
                          ("password", S))
CHAT_MESSAGES = _schema(("message_id", L), ("ts", TS), ("session_id", S),
                        ("message", S))
KNOWLEDGE_BASE = _schema(("kb_id", L), ("question", S), ("answer", S))
EMBEDDINGS = _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())),
                     ("label", I))

# The seven stored tables, in declared order.
STORED = {
    "customers": CUSTOMERS,
    "admins": ADMINS,
    "cars": CARS,
    "rentals": RENTALS,
    "payments": PAYMENTS,
    "customer_points": CUSTOMER_POINTS,
    "reward_history": REWARD_HISTORY,
}

LOGS = {
    "rental_requests": RENTAL_REQUESTS,
    "customer_requests": CUSTOMER_REQUESTS,
    "car_requests": CAR_REQUESTS,
    "signin_attempts": SIGNIN_ATTEMPTS,
    "chat_messages": CHAT_MESSAGES,
}

ALL = {**STORED, **LOGS, "knowledge_base": KNOWLEDGE_BASE,
       "embeddings": EMBEDDINGS}

# Declared constraints of the stored tables.
NOT_NULL = {
    "customers": ["first_name", "last_name", "email", "password"],
    "admins": ["username", "password"],
}
MAX_LENGTH = {
    "customers": {"first_name": 50, "last_name": 50, "email": 100,
                  "password": 255, "phone": 15, "address": 255},
    "admins": {"username": 50, "password": 255},
    "cars": {"model": 50, "make": 50, "registration_number": 20},
    "payments": {"payment_method": 50},
    "customer_points": {"tier": 10},
    "reward_history": {"transaction_type": 20},
}
# Allowed values of the enumerated columns, in declared order.
CAR_STATUSES = ["Available", "Rented", "Under Maintenance"]
RENTAL_STATUSES = ["Ongoing", "Completed", "Cancelled"]
ENUMS = {"cars": {"status": CAR_STATUSES},
         "rentals": {"status": RENTAL_STATUSES}}

# Primary key (first column) of each stored table.
PRIMARY_KEY = {name: schema.fields[0].name for name, schema in STORED.items()}
