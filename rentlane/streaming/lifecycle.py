"""The rental lifecycle as a stream: book, complete and cancel requests
applied to each car in arrival order, one outcome per request.

Each car's requests are applied one after another, and its state replaces the
row lock of an online system. Cars share a fixed number of groups, since a
group costs far more than a request does. A booking concerns the car it asks for; a
closing request concerns the car of the rental it names, whatever car it
carries. The state of a car is its status, the rentals opened on it by the
stream, and which of its stored ongoing rentals the stream has closed, so it
is bounded by the car's open rentals. It is seeded from the stored tables the
first time the car is seen.

Requests whose outcome needs no car (a malformed booking, an unknown car or
rental, an unknown action) are decided in column expressions and spread over
the groups.

Within a micro-batch a car's requests are sorted by (ts, request_id); across
micro-batches arrival order wins. Resent copies are dropped by request id,
however late they or other rows are. Outcomes go to an append-only Parquet
sink whose commit log, with the checkpoint, makes a restart neither lose nor
repeat outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.expr import ci_equals
from ..operators.changes import COST_LIMIT
from ..operators.quality import booking_checks

OUTCOME = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("action", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("car_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_cost", T.DecimalType(10, 2)),
])
OUTCOME_COLUMNS = [f.name for f in OUTCOME.fields]
# Input columns the state machine reads, in the order it unpacks them.
FIELDS = ["route", "decided", "car_status", "action", "customer_id", "rental_id", "days", "price",
          "customer_known", "stored_open", "owner", "owner_known", "stored_cost", "new_rental"]
STATE = T.StructType([T.StructField("json", T.StringType())])
# Groups that the cars are dealt to.
GROUPS = 1024


def open_rentals(rentals: DataFrame, customers: DataFrame) -> DataFrame:
    """The stored rentals a request can still close: Ongoing ones, with
    their car, owner, cost and whether the owner is a known customer.

    Only these can change state, so the stream joins against this table,
    which is bounded by the rentals in progress, not by the whole history.
    """
    owners = customers.select(F.col("customer_id"), F.lit(True).alias("owner_known"))
    return (rentals.filter(ci_equals("status", "Ongoing"))
            .select("rental_id", "car_id", "customer_id", "total_cost")
            .join(owners, "customer_id", "left")
            .select("rental_id", F.col("car_id").alias("stored_car"),
                    F.col("customer_id").alias("owner"), F.col("total_cost").alias("stored_cost"),
                    F.coalesce("owner_known", F.lit(False)).alias("owner_known")))


def first_new_rental(rentals: DataFrame) -> int:
    """What is added to a booking's request id to make its rental's id: the
    largest stored rental id, so no two rentals share an id."""
    return rentals.agg(F.coalesce(F.max("rental_id"), F.lit(0))).first()[0]


def named_bookings(log: DataFrame, offset: int) -> DataFrame:
    """The car of each rental that the stream may open and some request closes.

    Read from the landed log before the stream starts; it holds no more rows
    than there are such closing requests.
    """
    named = (log.filter(F.col("action").isin("complete", "cancel") & (F.col("rental_id") > offset))
             .select("rental_id").distinct())
    return (log.filter(F.col("action") == "book")
            .select((F.col("request_id") + offset).alias("rental_id"), F.col("car_id").alias("booked_car"))
            .join(named, "rental_id", "left_semi").dropDuplicates(["rental_id"]))


def prepare(requests: DataFrame, cars: DataFrame, customers: DataFrame, open_stored: DataFrame,
            booked: DataFrame, offset: int) -> DataFrame:
    """Attach to each request what its car's state machine needs from the
    stored tables, the car it is routed to, and its outcome where no car's
    state matters. ``open_stored`` is ``open_rentals``, ``booked`` is
    ``named_bookings``."""
    known = customers.select(F.col("customer_id").alias("_cust"), F.lit(True).alias("_cust_ok"))
    booking, closing = F.col("action") == "book", F.col("action").isin("complete", "cancel")
    # Most requests name no rental. Their own ids spread them over the tasks of the join.
    names_rental = closing & F.col("rental_id").isNotNull()
    x = (booking_checks(requests)
         .withColumn("_names", names_rental).withColumn("_key", F.when(names_rental, F.col("rental_id")).otherwise(F.col("request_id"))))
    for rentals in (open_stored, booked):
        named = rentals.withColumnRenamed("rental_id", "_key").withColumn("_names", F.lit(True))
        x = x.join(named, ["_key", "_names"], "left")
    x = x.withColumn("concerns", F.when(closing, F.coalesce("stored_car", "booked_car"))
                     .when(booking, F.col("car_id")))
    car = cars.select(F.col("car_id").alias("concerns"), F.col("status").alias("_car_status"),
                      F.col("price_per_day").alias("_price"), F.lit(True).alias("_car"))
    x = (x.join(car, "concerns", "left")
         .join(known, x["customer_id"] == known["_cust"], "left"))
    decided = (F.when(booking & (F.col("check") != "ok"), F.col("check"))
               .when(booking & F.col("_car").isNull(), "car_not_found")
               .when(closing & F.col("_car").isNull(), "not_found")
               .when(~booking & ~closing, "invalid_action"))
    route = F.when(decided.isNull(), F.col("concerns"))
    return x.select(
        F.pmod(F.xxhash64(F.coalesce(route, "request_id")), F.lit(GROUPS)).alias("group"), F.coalesce(route, F.lit(0)).alias("route"),
        decided.alias("decided"), "request_id", "ts", "action", "customer_id", "rental_id", "days",
        F.col("_car_status").alias("car_status"), F.col("_price").alias("price"),
        F.coalesce("_cust_ok", F.lit(False)).alias("customer_known"),
        "owner", F.coalesce("owner_known", F.lit(False)).alias("owner_known"),
        "stored_cost", F.col("stored_car").isNotNull().alias("stored_open"),
        (F.col("request_id") + offset).alias("new_rental"))


def car_state_machine():
    """The state machine of a group of cars as a self-contained function.

    Everything it uses is defined inside, so Spark ships it to the Python
    workers by value and they need not import this package.
    """
    import json
    from decimal import Decimal

    import numpy as np
    import pandas as pd

    cost_limit = COST_LIMIT

    def none(v):
        return None if v is None or v is pd.NaT or (isinstance(v, float) and pd.isna(v)) else v

    def to_int(v):
        v = none(v)
        return None if v is None else int(v)

    def apply_car_requests(key, batches, state):
        """Apply one micro-batch of requests to the cars of one group."""
        frames = list(batches)
        pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        order = np.lexsort((pdf["request_id"].to_numpy(), pdf["ts"].to_numpy()))
        col = {c: pdf[c].to_numpy()[order] for c in pdf.columns}
        # Per car: its status, the rentals opened by the stream, the stored ones that it closed.
        cars = json.loads(state.get[0]) if state.exists else {}
        outcomes, rentals, routes, owners, costs = [], [], [], [], []
        for (route, decided, car_status, action, customer_id, rental_id, days, price, customer_known,
             stored_open, stored_owner, owner_known, stored_cost, new_rental) in zip(*(col[c].tolist() for c in FIELDS)):
            outcome, rid, car, owner, cost = none(decided), None, None, None, None
            if outcome is None:
                car = int(route)
                st = cars.get(str(car))
                if st is None:
                    st = cars[str(car)] = [none(car_status), {}, []]
            if outcome is not None:
                pass
            elif action == "book":
                price = none(price)
                if (st[0] or "").lower() != "available":
                    outcome = "car_unavailable"
                elif price is None:
                    outcome = "no_price"
                elif Decimal(price) * int(days) >= cost_limit:
                    outcome = "cost_overflow"
                elif not customer_known:
                    outcome = "customer_not_found"
                else:
                    outcome, rid = "ok", int(new_rental)
                    owner, cost = to_int(customer_id), Decimal(price) * int(days)
                    st[0] = "Rented"
                    st[1][str(rid)] = [owner, str(cost)]
            else:
                target = to_int(rental_id)
                asker = to_int(customer_id)
                mine = st[1].get(str(target))
                is_open = True
                if mine is not None:
                    r_owner, r_cost, owner_ok = mine[0], Decimal(mine[1]), True
                elif stored_open and target not in st[2]:
                    r_owner, r_cost, owner_ok = to_int(stored_owner), none(stored_cost), bool(owner_known)
                else:
                    is_open = False
                if not is_open or (asker is not None and asker != r_owner):
                    outcome = "not_found"
                elif action == "complete" and not owner_ok:
                    outcome = "customer_not_found"
                elif action == "complete" and r_cost is None:
                    outcome = "invalid_cost"
                else:
                    outcome, rid = "ok", target
                    owner, cost = r_owner, r_cost
                    st[0] = "Available"
                    if mine is not None:
                        del st[1][str(rid)]
                    else:
                        st[2].append(rid)
            outcomes.append(outcome)
            rentals.append(rid)
            routes.append(car)
            owners.append(owner)
            costs.append(None if cost is None else Decimal(cost).quantize(Decimal("0.01")))
        state.update((json.dumps(cars),))
        yield pd.DataFrame({
            "request_id": col["request_id"], "ts": col["ts"], "action": col["action"],
            "outcome": outcomes, "rental_id": pd.array(rentals, dtype="Int64"),
            "car_id": pd.array(routes, dtype="Int64"),
            "customer_id": pd.array(owners, dtype="Int64"), "total_cost": costs})

    return apply_car_requests


def rental_lifecycle(requests: DataFrame, cars: DataFrame, customers: DataFrame,
                     open_stored: DataFrame, booked: DataFrame, offset: int) -> DataFrame:
    """Streaming outcomes of the request stream ``requests``.

    Every request id is remembered, so that no row is ever too late.
    """
    prepared = prepare(requests.dropDuplicates(["request_id"]), cars, customers, open_stored, booked, offset)
    return (prepared.groupBy("group")
            .applyInPandasWithState(car_state_machine(), OUTCOME, STATE, "append",
                                    GroupStateTimeout.NoTimeout))
