"""A one-request-at-a-time model of the bulk change jobs, used as the
brute-force answer the Spark jobs must reproduce. It reads the Parquet files
directly and walks the requests in (ts, request_id) order."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

CAR_STATUSES = ["Available", "Rented", "Under Maintenance"]


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def requests(folder: str, log: str, action: str) -> list[dict]:
    seen, out = set(), []
    for r in rows(folder, log):
        if r["action"] == action and r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append(r)
    return sorted(out, key=lambda r: (r["ts"], r["request_id"]))


def parse_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", s):
        return None
    y, m, d = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def lower(s):
    return None if s is None else s.lower()


def book(folder):
    cars = {c["car_id"]: dict(c) for c in rows(folder, "cars")}
    customers = {c["customer_id"] for c in rows(folder, "customers")}
    next_id = max([r["rental_id"] for r in rows(folder, "rentals")] or [0])
    out, new = {}, []
    for q in requests(folder, "rental_requests", "book"):
        res = (None, None)
        s, e = parse_date(q["start_date"]), parse_date(q["end_date"])
        car = cars.get(q["car_id"])
        if None in (q["customer_id"], q["car_id"], q["start_date"], q["end_date"]):
            oc = "missing_fields"
        elif s is None or e is None:
            oc = "invalid_date"
        elif (e - s).days < 1:
            oc = "invalid_range"
        elif car is None:
            oc = "car_not_found"
        elif lower(car["status"]) != "available":
            oc = "car_unavailable"
        elif car["price_per_day"] is None:
            oc = "no_price"
        elif car["price_per_day"] * (e - s).days >= 100000000:
            oc = "cost_overflow"
        elif q["customer_id"] not in customers:
            oc = "customer_not_found"
        else:
            oc = "ok"
            next_id += 1
            cost = car["price_per_day"] * (e - s).days
            car["status"] = "Rented"
            res = (next_id, cost)
            new.append((next_id, q["customer_id"], q["car_id"], s, e, cost, "Ongoing"))
        out[q["request_id"]] = (oc,) + res
    return out, cars, new


def _close(folder, action, with_points):
    rentals = {r["rental_id"]: dict(r) for r in rows(folder, "rentals")}
    cars = {c["car_id"]: dict(c) for c in rows(folder, "cars")}
    customers = {c["customer_id"] for c in rows(folder, "customers")}
    out, earned = {}, {}
    for q in requests(folder, "rental_requests", action):
        r = rentals.get(q["rental_id"])
        ok_owner = r is not None and (q["customer_id"] is None or q["customer_id"] == r["customer_id"])
        if (r is None or lower(r["status"]) != "ongoing" or r["car_id"] not in cars
                or not ok_owner):
            out[q["request_id"]] = ("not_found", None)
            continue
        if with_points and r["customer_id"] not in customers:
            out[q["request_id"]] = ("customer_not_found", None)
            continue
        if with_points and r["total_cost"] is None:
            out[q["request_id"]] = ("invalid_cost", None)
            continue
        r["status"] = "Completed" if with_points else "Cancelled"
        cars[r["car_id"]]["status"] = "Available"
        if with_points:
            pts = int(r["total_cost"] / 100)
            earned[r["customer_id"]] = earned.get(r["customer_id"], 0) + pts
            out[q["request_id"]] = ("ok", pts)
        else:
            out[q["request_id"]] = ("ok", r["car_id"])
    return out, rentals, cars, earned


def complete(folder):
    return _close(folder, "complete", True)


def cancel(folder):
    return _close(folder, "cancel", False)


def register(folder):
    custs = rows(folder, "customers")
    emails = {lower(c["email"]) for c in custs}
    next_id = max([c["customer_id"] for c in custs] or [0])
    out = {}
    for q in requests(folder, "customer_requests", "register"):
        fields = [q[f] for f in ["first_name", "last_name", "email", "phone", "address", "password"]]
        if any(v is None for v in fields):
            out[q["request_id"]] = ("missing_fields", None)
        elif lower(q["email"]) in emails:
            out[q["request_id"]] = ("duplicate_email", None)
        else:
            emails.add(lower(q["email"]))
            next_id += 1
            out[q["request_id"]] = ("ok", next_id)
    return out


def update_customers(folder):
    import hashlib
    custs = {c["customer_id"]: dict(c) for c in rows(folder, "customers")}
    holders = {}
    for c in custs.values():
        holders.setdefault(lower(c["email"]), set()).add(c["customer_id"])
    claims, out = {}, {}
    fields = ["first_name", "last_name", "email", "phone", "address"]
    for q in requests(folder, "customer_requests", "update"):
        cid = q["customer_id"]
        if cid is None or cid not in custs:
            oc = "not_found"
        elif any(q[f] is None for f in fields):
            oc = "missing_fields"
        else:
            k = lower(q["email"])
            if (holders.get(k, set()) - {cid}) or (k in claims and claims[k] != cid):
                oc = "duplicate_email"
            else:
                oc = "ok"
                claims.setdefault(k, cid)
                for f in fields:
                    custs[cid][f] = q[f]
                if q["password"]:
                    custs[cid]["password"] = hashlib.sha256(q["password"].encode()).hexdigest()
        out[q["request_id"]] = (oc, cid)
    return out, custs


def delete_customers(folder):
    custs = {c["customer_id"] for c in rows(folder, "customers")}
    rentals = rows(folder, "rentals")
    payments = rows(folder, "payments")
    loyal = {p["customer_id"] for p in rows(folder, "customer_points")} | \
        {h["customer_id"] for h in rows(folder, "reward_history")}
    deleted, out = set(), {}
    for q in requests(folder, "customer_requests", "delete"):
        cid = q["customer_id"]
        mine = [r for r in rentals if r["customer_id"] == cid] if cid is not None else []
        if cid is None or cid not in custs or cid in deleted:
            out[q["request_id"]] = ("not_found", 0, 0)
        elif any(lower(r["status"]) == "ongoing" for r in mine):
            out[q["request_id"]] = ("has_active_rentals", 0, 0)
        elif cid in loyal:
            out[q["request_id"]] = ("has_loyalty_rows", 0, 0)
        else:
            deleted.add(cid)
            ids = {r["rental_id"] for r in mine}
            npay = sum(1 for p in payments if p["rental_id"] in ids)
            out[q["request_id"]] = ("ok", len(mine), npay)
    return out


def _int_ok(s):
    return s is not None and re.fullmatch(r"[+-]?[0-9]+", s) is not None and -2**31 <= int(s) < 2**31


def _price(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    p = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return p if abs(p) <= Decimal("99999999.99") else None


def _status(s):
    for c in CAR_STATUSES:
        if s is not None and s.lower() == c.lower():
            return c
    return None


def add_cars(folder):
    cars = rows(folder, "cars")
    regs = {lower(c["registration_number"]) for c in cars if c["registration_number"] is not None}
    next_id = max([c["car_id"] for c in cars] or [0])
    out = {}
    for q in requests(folder, "car_requests", "add"):
        f = [q[k] for k in ["model", "make", "year", "registration_number", "price_per_day", "status"]]
        if any(v is None for v in f):
            out[q["request_id"]] = ("missing_fields", None)
        elif not _int_ok(q["year"]) or _price(q["price_per_day"]) is None or _status(q["status"]) is None:
            out[q["request_id"]] = ("invalid_value", None)
        elif lower(q["registration_number"]) in regs:
            out[q["request_id"]] = ("duplicate_registration", None)
        else:
            regs.add(lower(q["registration_number"]))
            next_id += 1
            out[q["request_id"]] = ("ok", next_id)
    return out


def update_cars(folder):
    cars = {c["car_id"]: dict(c) for c in rows(folder, "cars")}
    holders = {}
    for c in cars.values():
        if c["registration_number"] is not None:
            holders.setdefault(lower(c["registration_number"]), set()).add(c["car_id"])
    claims, out = {}, {}
    for q in requests(folder, "car_requests", "update"):
        cid = q["car_id"]
        k = lower(q["registration_number"])
        if cid is None or cid not in cars:
            oc = "not_found"
        elif ((q["year"] is not None and not _int_ok(q["year"]))
              or (q["price_per_day"] is not None and _price(q["price_per_day"]) is None)
              or (q["status"] is not None and _status(q["status"]) is None)):
            oc = "invalid_value"
        elif k is not None and ((holders.get(k, set()) - {cid}) or (k in claims and claims[k] != cid)):
            oc = "duplicate_registration"
        else:
            oc = "ok"
            if k is not None:
                claims.setdefault(k, cid)
            cars[cid].update(model=q["model"], make=q["make"],
                             year=None if q["year"] is None else int(q["year"]),
                             registration_number=q["registration_number"],
                             price_per_day=_price(q["price_per_day"]), status=_status(q["status"]))
        out[q["request_id"]] = (oc, cid)
    return out, cars


def delete_cars(folder):
    cars = {c["car_id"] for c in rows(folder, "cars")}
    rentals = rows(folder, "rentals")
    payments = rows(folder, "payments")
    deleted, out = set(), {}
    for q in requests(folder, "car_requests", "delete"):
        cid = q["car_id"]
        if cid is None or cid not in cars or cid in deleted:
            out[q["request_id"]] = ("not_found", 0, 0)
        else:
            deleted.add(cid)
            ids = {r["rental_id"] for r in rentals if r["car_id"] == cid}
            npay = sum(1 for p in payments if p["rental_id"] in ids)
            out[q["request_id"]] = ("ok", len(ids), npay)
    return out


def insert_ignore(folder):
    cars = rows(folder, "cars")
    regs = {lower(c["registration_number"]) for c in cars if c["registration_number"] is not None}
    next_id = max([c["car_id"] for c in cars] or [0])
    out = {}
    for q in requests(folder, "car_requests", "add"):
        k = lower(q["registration_number"])
        if k is None or k not in regs:
            if k is not None:
                regs.add(k)
            next_id += 1
            out[q["request_id"]] = (True, next_id)
        else:
            out[q["request_id"]] = (False, None)
    return out


def lifecycle(folder, completions=None):
    """The interleaved stream applied one request at a time. A closing request
    concerns the rental it names, whatever car it carries; a rental that the
    stream opened has the largest stored id plus its request's id."""
    cars = {c["car_id"]: dict(c) for c in rows(folder, "cars")}
    customers = {c["customer_id"] for c in rows(folder, "customers")}
    stored = {r["rental_id"]: dict(r) for r in rows(folder, "rentals")}
    offset = max(stored, default=0)
    opened = {}  # rental_id -> (car, owner, cost)
    closed = set()
    seen, reqs = set(), []
    for r in sorted(rows(folder, "rental_requests"), key=lambda r: (r["ts"], r["request_id"])):
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            reqs.append(r)
    status = {k: v["status"] for k, v in cars.items()}
    out = {}
    for q in reqs:
        a = q["action"]
        if a not in ("book", "complete", "cancel"):
            out[q["request_id"]] = (a, "invalid_action", None)
            continue
        if a == "book":
            s, e = parse_date(q["start_date"]), parse_date(q["end_date"])
            car = cars.get(q["car_id"])
            if None in (q["customer_id"], q["car_id"], q["start_date"], q["end_date"]):
                oc = "missing_fields"
            elif s is None or e is None:
                oc = "invalid_date"
            elif (e - s).days < 1:
                oc = "invalid_range"
            elif car is None:
                oc = "car_not_found"
            elif lower(status[q["car_id"]]) != "available":
                oc = "car_unavailable"
            elif car["price_per_day"] is None:
                oc = "no_price"
            elif car["price_per_day"] * (e - s).days >= 100000000:
                oc = "cost_overflow"
            elif q["customer_id"] not in customers:
                oc = "customer_not_found"
            else:
                oc = "ok"
                status[q["car_id"]] = "Rented"
                opened[offset + q["request_id"]] = (q["car_id"], q["customer_id"],
                                                    car["price_per_day"] * (e - s).days)
            out[q["request_id"]] = (a, oc, offset + q["request_id"] if oc == "ok" else None)
            continue
        rid = q["rental_id"]
        st = stored.get(rid)
        if rid in opened:
            route, owner, cost = opened[rid]
            known_owner, source = True, "stream"
        elif (st is not None and st["car_id"] is not None and lower(st["status"]) == "ongoing"
              and rid not in closed):
            route = st["car_id"]
            owner, cost = st["customer_id"], st["total_cost"]
            known_owner, source = owner in customers, "stored"
        else:
            out[q["request_id"]] = (a, "not_found", None)
            continue
        if route not in cars or (q["customer_id"] is not None and q["customer_id"] != owner):
            oc = "not_found"
        elif a == "complete" and not known_owner:
            oc = "customer_not_found"
        elif a == "complete" and cost is None:
            oc = "invalid_cost"
        else:
            oc = "ok"
            status[route] = "Available"
            if a == "complete" and completions is not None:
                completions.append((owner, cost))
            if source == "stream":
                del opened[rid]
            else:
                closed.add(rid)
        out[q["request_id"]] = (a, oc, rid if oc == "ok" else None)
    return out
