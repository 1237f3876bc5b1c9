"""All request logs applied one request at a time to tables held as dicts, the
answer that the replay job must reproduce."""

from __future__ import annotations

import hashlib

from .sequential_model import _int_ok, _price, _status, lower, parse_date

CONTACT = ["first_name", "last_name", "email", "phone", "address"]
CAR = ["model", "make", "year", "registration_number", "price_per_day", "status"]
LOGS = ["car_requests", "customer_requests", "rental_requests"]


class Shop:
    def __init__(self, tables):
        self.cars, self.customers, self.rentals = (
            {r[k]: dict(r) for r in tables[t]} for t, k in (("cars", "car_id"), ("customers", "customer_id"), ("rentals", "rental_id")))
        self.payments, self.ledger = list(tables["payments"]), list(tables["reward_history"])
        self.points = {r["customer_id"]: dict(r) for r in tables["customer_points"]}
        self.first = {n: max(getattr(self, n), default=0) for n in ("cars", "customers", "rentals")}
        self.history_id = max((h["history_id"] for h in self.ledger), default=0)

    def drop_rentals(self, column, value):
        gone = {i for i, r in self.rentals.items() if r[column] == value}
        self.rentals = {i: r for i, r in self.rentals.items() if i not in gone}
        self.payments = [p for p in self.payments if p["rental_id"] not in gone]

    def car_requests(self, q):
        i, action = q["car_id"], q["action"]
        if action not in ("add", "update", "delete"):
            return "invalid_action", None
        if action == "add":
            i = self.first["cars"] + q["request_id"]
            if any(q[f] is None for f in CAR):
                return "missing_fields", None
        elif i not in self.cars:
            return "not_found", None
        if action == "delete":
            del self.cars[i]
            self.drop_rentals("car_id", i)
            return "ok", i
        if any(q[f] is not None and bad(q[f]) for f, bad in (
                ("year", lambda v: not _int_ok(v)), ("price_per_day", lambda v: _price(v) is None), ("status", lambda v: _status(v) is None))):
            return "invalid_value", None
        key = lower(q["registration_number"])
        if key is not None and any(lower(c["registration_number"]) == key for j, c in self.cars.items() if j != i):
            return "duplicate_registration", None
        self.cars[i] = {"car_id": i, "model": q["model"], "make": q["make"], "year": None if q["year"] is None else int(q["year"]),
                        "registration_number": q["registration_number"], "price_per_day": _price(q["price_per_day"]), "status": _status(q["status"])}
        return "ok", i

    def customer_requests(self, q):
        i, action = q["customer_id"], q["action"]
        if action not in ("register", "update", "delete"):
            return "invalid_action", None
        if action == "register":
            i = self.first["customers"] + q["request_id"]
        elif i not in self.customers:
            return "not_found", None
        if action == "delete":
            if any(r["customer_id"] == i and lower(r["status"]) == "ongoing" for r in self.rentals.values()):
                return "has_active_rentals", None
            if i in self.points or any(h["customer_id"] == i for h in self.ledger):
                return "has_loyalty_rows", None
            del self.customers[i]
            self.drop_rentals("customer_id", i)
            return "ok", i
        if any(q[f] is None for f in CONTACT) or (action == "register" and q["password"] is None):
            return "missing_fields", None
        if any(lower(c["email"]) == lower(q["email"]) for j, c in self.customers.items() if j != i):
            return "duplicate_email", None
        row = self.customers.setdefault(i, {"customer_id": i, "created_at": q["ts"]})
        row.update({f: q[f] for f in CONTACT})
        if q["password"] or action == "register":
            row["password"] = hashlib.sha256(q["password"].encode()).hexdigest()
        return "ok", i

    def rental_requests(self, q):
        action = q["action"]
        if action not in ("book", "complete", "cancel"):
            return "invalid_action", None
        if action == "book":
            start, end, car = parse_date(q["start_date"]), parse_date(q["end_date"]), self.cars.get(q["car_id"])
            if None in (q["customer_id"], q["car_id"], q["start_date"], q["end_date"]):
                return "missing_fields", None
            if start is None or end is None:
                return "invalid_date", None
            if (end - start).days < 1:
                return "invalid_range", None
            if car is None:
                return "car_not_found", None
            if lower(car["status"]) != "available":
                return "car_unavailable", None
            if car["price_per_day"] is None:
                return "no_price", None
            cost = car["price_per_day"] * (end - start).days
            if cost >= 10**8:
                return "cost_overflow", None
            if q["customer_id"] not in self.customers:
                return "customer_not_found", None
            i = self.first["rentals"] + q["request_id"]
            self.rentals[i] = {"rental_id": i, "customer_id": q["customer_id"], "car_id": q["car_id"], "start_date": start,
                               "end_date": end, "total_cost": cost, "status": "Ongoing"}
            car["status"] = "Rented"
            return "ok", i
        i, r = q["rental_id"], self.rentals.get(q["rental_id"])
        if (r is None or lower(r["status"]) != "ongoing" or r["car_id"] not in self.cars
                or q["customer_id"] not in (None, r["customer_id"])):
            return "not_found", None
        if action == "complete":
            owner = r["customer_id"]
            if owner not in self.customers:
                return "customer_not_found", None
            if r["total_cost"] is None:
                return "invalid_cost", None
            self.history_id += 1
            earned = int(r["total_cost"] / 100)
            self.ledger.append({"history_id": self.history_id, "customer_id": owner, "points_earned": earned})
            row = self.points.setdefault(owner, {"points": 0})
            row["points"] = (row["points"] or 0) + earned
        r["status"] = "Completed" if action == "complete" else "Cancelled"
        self.cars[r["car_id"]]["status"] = "Available"
        return "ok", i


def replay(tables, logs):
    """Outcomes by (log, request_id), and the shop after the last request."""
    shop, out = Shop(tables), {}
    for _, log, i, q in sorted(((q["ts"], log, q["request_id"], q) for log in LOGS for q in logs[log]), key=lambda x: x[:3]):
        if (log, i) not in out:
            out[log, i] = getattr(shop, log)(q)
    return out, shop
