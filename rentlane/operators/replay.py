"""Replay of all request logs in the order in which requests came.

What a request finds depends on what earlier ones did, across logs: an added
car can be booked, a deleted account's email is free again. Requests are not
walked one at a time. Each turn decides all of them at once against the changes
that the turn before let through, looked up as they stood at each request. A
request depends on earlier ones only, so once a turn lets the same changes
through as the one before, every outcome is what a replay one at a time gives;
the number of turns is the longest chain of requests that hang on one another,
not their number.

Bookings of a car between two events that set its status need no turns among
themselves: the first valid one wins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expr import ci_equals, points_for_cost, sha256_hex
from ..session import new_work_dir
from . import loyalty
from .changes import CAR_FIELDS, COMPLETION_NOTE, COST_LIMIT, MONEY, ChangeResult, _car_values
from .quality import booking_checks
from .sequence import ordinal

#: What a turn tells of the rentals that bookings make.
RENTAL = ["cost", "rental_id", "customer_id", "car_id"]
#: After every request.
END = (1 << 63) - 1
ACTIONS = {"car_requests": ["add", "update", "delete"], "customer_requests": ["register", "update", "delete"],
           "rental_requests": ["book", "complete", "cancel"]}
CONTACT = ["first_name", "last_name", "email", "phone", "address"]
#: What the replay reads of each log, besides time, id and action.
FIELDS = {"car_requests": ["car_id", *CAR_FIELDS], "customer_requests": ["customer_id", *CONTACT, "password"],
          "rental_requests": ["rental_id", "customer_id", "car_id", "start_date", "end_date"]}


def _resolved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder. Unlike a checkpoint, files tell
    their size, so that Spark can choose how to join them."""
    path = new_work_dir(df.sparkSession, "replay")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_order(logs: dict[str, DataFrame]) -> DataFrame:
    """All requests in one table, numbered (``pos``, from 1) by time, log and id.

    Each log's fields are in a column of its name, so that no row carries those
    of the others.
    """
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                   [df.select("ts", F.lit(name).alias("log"), "request_id", "action", F.struct(*FIELDS[name]).alias(name))
                    for name, df in logs.items()])
    return ordinal(every, ["ts", "log", "request_id"], name="pos")


def _largest(df: DataFrame, column: str) -> int:
    return df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]


def _null(*names: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names])


class _Replay:
    """The requests of each kind, with what can be told of them alone."""

    def __init__(self, tables: dict[str, DataFrame], logs: dict[str, DataFrame]):
        self.tables = tables
        self.requests = r = in_order(logs)
        self.first_id = {n: _largest(tables[n], k) for n, k in (("customers", "customer_id"), ("cars", "car_id"), ("rentals", "rental_id"))}
        of = lambda log, *actions: r.where((F.col("log") == log) & F.col("action").isin(*actions)).select(
            "pos", "ts", "request_id", "action", f"{log}.*")
        new_id = lambda table: F.col("request_id") + self.first_id[table]
        cars = _car_values(of("car_requests", *ACTIONS["car_requests"]))
        adds = F.col("action") == "add"
        self.cars = _resolved(cars.select(
            "pos", "action", F.when(adds, new_id("cars")).otherwise(F.col("car_id")).alias("id"), F.lower("registration_number").alias("key"),
            (adds & _null(*CAR_FIELDS)).alias("missing"),
            ((F.col("action") != "delete") & (F.col("_bad_year") | F.col("_bad_price") | F.col("_bad_status"))).alias("invalid"),
            "model", "make", F.col("_year").alias("year"), "registration_number", F.col("_status").alias("status"), F.col("_price").alias("price_per_day")))
        registers, deletes = F.col("action") == "register", F.col("action") == "delete"
        self.customers = _resolved(of("customer_requests", *ACTIONS["customer_requests"]).select(
            "pos", "ts", "action", F.when(registers, new_id("customers")).otherwise(F.col("customer_id")).alias("id"), F.lower("email").alias("key"),
            (~deletes & (_null(*CONTACT) | (registers & F.col("password").isNull()))).alias("missing"), F.lit(False).alias("invalid"),
            *CONTACT, "password"))
        self.closes = _resolved(of("rental_requests", "complete", "cancel").select(
            "pos", "ts", "action", "rental_id", F.col("customer_id").alias("asker")))
        books = booking_checks(of("rental_requests", "book"))
        self.refused = _resolved(books.where("check != 'ok'").select("pos", F.col("check").alias("outcome")))
        self.books = _resolved(self.with_steady(books.where("check = 'ok'").select(
            "pos", new_id("rentals").alias("rental_id"), "customer_id", "car_id", "start", "end", "days")))
        self.doubtful = _resolved(self.books.where("steady IS NULL"))
        # Only keys that some request asks for can be in its way.
        self.keys = {table: _resolved(tables[table].select(F.col(tables[table].columns[0]).alias("id"), F.lower(unique).alias("key"))
                                      .join(requests.where("action != 'delete'").select("key").distinct(), "key", "left_semi").select("id", "key"))
                     for table, unique, requests in (("cars", "registration_number", self.cars), ("customers", "email", self.customers))}
        self.open = _resolved(tables["rentals"].where(ci_equals("status", "Ongoing")).select(
            "rental_id", F.col("customer_id").alias("owner"), "car_id", F.col("total_cost").alias("cost"), F.lit(0).cast("long").alias("born")))
        loyal = reduce(DataFrame.unionByName, [tables[t].select(F.col("customer_id").alias("owner")) for t in ("customer_points", "reward_history")])
        self.loyal = _resolved(loyal.join(self.customers.where("action = 'delete'").select(F.col("id").alias("owner")), "owner", "left_semi")
                               .distinct().withColumn("since", F.lit(0).cast("long")))

    def with_steady(self, books: DataFrame) -> DataFrame:
        """Bookings with ``steady``: whether their customer exists, or null if
        that hangs on other requests."""
        stored = self.tables["customers"].select("customer_id", F.lit(True).alias("stored"))
        moving = self.customers.where("action != 'update'").select(F.col("id").alias("customer_id")).distinct().withColumn("moving", F.lit(True))
        customers = stored.join(moving, "customer_id", "full_outer").select(
            "customer_id", F.when(F.col("moving").isNull(), True).alias("steady"), F.lit(True).alias("named"))
        return books.join(customers, "customer_id", "left").select(
            *books.columns, F.when(F.col("named").isNull(), False).otherwise(F.col("steady")).alias("steady"))

    def lives(self, table: str, ok: DataFrame) -> DataFrame:
        """When each row of ``cars`` or ``customers`` came and went: ``id``, ``born``, ``died``."""
        stored = self.tables[table]
        born = stored.select(F.col(stored.columns[0]).alias("id"), F.lit(0).cast("long").alias("born")).unionByName(
            ok.where(F.col("action").isin("add", "register")).select("id", F.col("pos").alias("born")))
        died = ok.where("action = 'delete'").groupBy("id").agg(F.min("pos").alias("died"))
        return born.join(died, "id", "left").withColumn("died", F.coalesce("died", F.lit(END)))

    def rows(self, table: str, requests: DataFrame, ok: DataFrame, reason: str) -> DataFrame:
        """Outcomes of requests for rows with a key that no two may hold at once."""
        lives = self.lives(table, ok)
        keys = self.keys[table].withColumn("pos", F.lit(0).cast("long")).unionByName(
            ok.where("action != 'delete'").select("id", "key", "pos"))
        until = F.coalesce(F.lead("pos").over(Window.partitionBy("id").orderBy("pos")), F.lit(END))
        held = (keys.withColumn("until", until).join(lives.select("id", "died"), "id").where(F.col("key").isNotNull())
                .select(F.col("id").alias("holder"), "key", F.col("pos").alias("since"), F.least("until", "died").alias("until")))
        taken = (requests.where("action != 'delete'").select("pos", "id", "key").join(held, "key")
                 .where("holder != id AND since < pos AND pos <= until").select("pos").distinct().withColumn("taken", F.lit(True)))
        new = F.col("action").isin("add", "register")
        alive = F.coalesce((F.col("born") < F.col("pos")) & (F.col("pos") <= F.col("died")), F.lit(False))
        return requests.join(lives, "id", "left").join(taken, "pos", "left").withColumn(
            "outcome", F.when(~new & ~alive, "not_found").when(F.col("missing"), "missing_fields")
            .when(F.col("invalid"), "invalid_value").when(F.col("taken"), reason).otherwise("ok")).drop("born", "died", "taken")

    def rentals(self, made: DataFrame) -> DataFrame:
        """Stored rentals that are open and those that bookings made."""
        return self.open.unionByName(made.select("rental_id", F.col("customer_id").alias("owner"), "car_id", "cost", F.col("pos").alias("born")))

    def closings(self, rentals: DataFrame, cars: DataFrame, customers: DataFrame) -> DataFrame:
        """Outcomes of requests to complete or cancel a rental."""
        at = lambda lives, name: lives.select(F.col("id").alias(name), F.col("born").alias(f"{name}_born"), F.col("died").alias(f"{name}_died"))
        alive = lambda name: F.coalesce((F.col(f"{name}_born") < F.col("pos")) & (F.col("pos") <= F.col(f"{name}_died")), F.lit(False))
        x = (self.closes.join(rentals, "rental_id", "left").join(at(cars, "car_id"), "car_id", "left")
             .join(at(customers, "owner"), "owner", "left"))
        found = F.coalesce((F.col("born") < F.col("pos")) & (F.col("asker").isNull() | (F.col("asker") == F.col("owner"))), F.lit(False))
        completes = F.col("action") == "complete"
        x = x.withColumn("reason", F.when(~found | ~alive("car_id"), "not_found").when(completes & ~alive("owner"), "customer_not_found")
                         .when(completes & F.col("cost").isNull(), "invalid_cost").otherwise("ok"))
        first = F.min(F.when(F.col("reason") == "ok", F.col("pos"))).over(Window.partitionBy("rental_id"))
        return x.withColumn("first", first).select(
            "pos", "ts", "action", "rental_id", "owner", "car_id", "cost",
            F.when(F.col("pos") > F.col("first"), "not_found").otherwise(F.col("reason")).alias("outcome"))

    def bookings(self, cars: DataFrame, closed: DataFrame, customers: DataFrame) -> DataFrame:
        """Outcomes of bookings, with the rental that each successful one makes."""
        state = lambda exists, price: F.struct(exists.alias("exists"), price.alias("price"))
        status = F.struct(F.col("pos").alias("since"), F.col("status"))
        known = self.tables["cars"].select("car_id", F.lit(0).cast("long").alias("pos"), "price_per_day", "status", F.lit(True).alias("there")).unionByName(
            cars.select(F.col("id").alias("car_id"), "pos", "price_per_day", "status", (F.col("action") != "delete").alias("there")))
        events = known.select("car_id", "pos", status.alias("status"), state(F.col("there"), F.col("price_per_day")).alias("car")).unionByName(
            closed.select("car_id", "pos", F.lit("Available").alias("status")).select("car_id", "pos", status.alias("status")), allowMissingColumns=True)
        there = F.coalesce((F.col("born") < F.col("pos")) & (F.col("pos") <= F.col("died")), F.lit(False))
        doubtful = (self.doubtful.join(customers.withColumnRenamed("id", "customer_id"), "customer_id", "left")
                    .withColumn("steady", there).select(*self.books.columns))
        books = self.books.where("steady IS NOT NULL").unionByName(doubtful).drop("start", "end")
        # Rows stream past in order; none is kept but the last event.
        before = Window.partitionBy("car_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        x = (books.unionByName(events, allowMissingColumns=True)
             .withColumn("status", F.last("status", True).over(before)).withColumn("car", F.last("car", True).over(before))
             .where(F.col("rental_id").isNotNull()))
        cost = F.col("car.price") * F.col("days").cast(T.DecimalType(10, 0))
        reason = (F.when(~F.coalesce("car.exists", F.lit(False)), "car_not_found")
                  .when(~F.coalesce(ci_equals("status.status", "Available"), F.lit(False)), "car_unavailable")
                  .when(F.col("car.price").isNull(), "no_price").when(cost >= COST_LIMIT, "cost_overflow")
                  .when(F.col("steady"), "ok").otherwise("customer_not_found"))
        x = x.withColumn("reason", reason).withColumn("cost", F.when(F.col("reason") == "ok", cost.cast(MONEY)))
        winner = F.min(F.when(F.col("reason") == "ok", F.col("pos"))).over(Window.partitionBy("car_id", "status.since"))
        late = (F.col("pos") > F.col("winner")) & (F.col("reason") != "car_not_found")
        outcome = F.when(late, "car_unavailable").otherwise(F.col("reason"))
        return x.withColumn("winner", winner).withColumn("outcome", outcome).select(
            "pos", "outcome", *(F.when(F.col("outcome") == "ok", F.col(c)).alias(c) for c in RENTAL))

    def guarded(self, decided: DataFrame, rentals: DataFrame, closed: DataFrame, cars: DataFrame) -> DataFrame:
        """Deletions of accounts fail while they have a rental or loyalty rows."""
        deletes = decided.where("action = 'delete' AND outcome = 'ok'").select("pos", F.col("id").alias("owner"))
        ended = closed.select("rental_id", F.col("pos").alias("closed"))
        running = (rentals.join(deletes.select("owner").distinct(), "owner", "left_semi").join(ended, "rental_id", "left")
                   .join(cars.select(F.col("id").alias("car_id"), "died"), "car_id", "left"))
        active = (deletes.join(running, "owner").where((F.col("born") < F.col("pos")) & (F.col("pos") <= F.coalesce(F.least("closed", "died"), F.lit(END))))
                  .select("pos").distinct().withColumn("active", F.lit(True)))
        loyal = (self.loyal.unionByName(closed.where("action = 'complete'").select("owner", F.col("pos").alias("since")))
                 .groupBy("owner").agg(F.min("since").alias("loyal")))
        held = deletes.join(active, "pos", "left").join(loyal, "owner", "left").select("pos", "active", "loyal")
        return decided.join(held, "pos", "left").withColumn(
            "outcome", F.when(F.col("active"), "has_active_rentals").when(F.col("loyal") < F.col("pos"), "has_loyalty_rows")
            .otherwise(F.col("outcome"))).drop("active", "loyal")

    def nothing(self) -> dict[str, DataFrame]:
        """What the first turn starts from: no request has changed anything."""
        requests = {"edits": self.cars, "people": self.customers, "made": self.books.withColumn("cost", F.lit(None).cast(MONEY))}
        return {name: x.where(F.lit(False)) for name, x in requests.items()}

    def turn(self, before: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], list[DataFrame]]:
        """Decide all requests against the changes that ``before`` let through.

        Returns the changes that this turn lets through, in a table for each kind
        since most steps need the few of one kind only, and all outcomes.
        """
        people, rentals = before["people"], self.rentals(before["made"])
        cars = _resolved(self.rows("cars", self.cars, before["edits"], "duplicate_registration")
                         .select("pos", "action", "id", "key", "status", "price_per_day", "outcome"))
        edits = cars.where("outcome = 'ok'")
        car_lives, lives = self.lives("cars", edits), self.lives("customers", people)
        closings = _resolved(self.closings(rentals, car_lives, lives))
        closed = _resolved(closings.where("outcome = 'ok'"))
        customers = _resolved(self.guarded(self.rows("customers", self.customers, people, "duplicate_email"), rentals, closed, car_lives)
                              .select("pos", "action", "id", "key", "outcome"))
        bookings = _resolved(self.bookings(edits, closed, lives))
        changes = {"edits": edits, "people": customers.where("outcome = 'ok'"), "closed": closed, "made": _resolved(bookings.where("outcome = 'ok'"))}
        return changes, [x.select("pos", "outcome") for x in (cars, customers, closings, bookings)]

    def new_tables(self, changes: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """The stored tables as the last request leaves them."""
        t, closed, made = self.tables, changes["closed"], changes["made"]
        cars, people = (x.join(changes[name].select("pos"), "pos", "left_semi") for x, name in ((self.cars, "edits"), (self.customers, "people")))

        gone_cars, gone_people = (x.where("action = 'delete'").select("id").distinct() for x in (cars, people))
        edits = cars.where("action != 'delete'")
        stored = t["cars"].withColumn("pos", F.lit(0).cast("long"))
        versions = stored.unionByName(edits.withColumnRenamed("id", "car_id").select(*stored.columns))
        states = (versions.select("car_id", "pos", "status").unionByName(closed.select("car_id", "pos", F.lit("Available").alias("status")))
                  .unionByName(made.select("car_id", "pos", F.lit("Rented").alias("status")))
                  .groupBy("car_id").agg(F.max_by(F.struct("status"), "pos").alias("now")))
        rest = [c for c in t["cars"].columns if c not in ("car_id", "status")]
        new_cars = (versions.groupBy("car_id").agg(F.max_by(F.struct(*rest), "pos").alias("last")).join(states, "car_id")
                    .join(gone_cars.withColumnRenamed("id", "car_id"), "car_id", "left_anti").select("car_id", "last.*", "now.status").select(*t["cars"].columns))

        new = people.where("action = 'register'").select(F.col("id").alias("customer_id"), *CONTACT, sha256_hex("password").alias("password"),
                                                         F.col("ts").alias("created_at"))
        changed = people.where("action = 'update'").groupBy(F.col("id").alias("customer_id")).agg(
            F.max_by(F.struct(*CONTACT), "pos").alias("last"), F.max_by("password", F.when(F.col("password") != "", F.col("pos"))).alias("typed"))
        edited = [F.when(F.col("last").isNotNull(), F.col("last")[c]).otherwise(F.col(c)).alias(c) if c in CONTACT else
                  F.coalesce(sha256_hex("typed"), c).alias(c) if c == "password" else F.col(c) for c in t["customers"].columns]
        new_customers = (t["customers"].unionByName(new, allowMissingColumns=True).join(changed, "customer_id", "left").select(*edited)
                         .join(gone_people.withColumnRenamed("id", "customer_id"), "customer_id", "left_anti"))

        booked = self.books.join(made.select("pos", "cost"), "pos").select(
            "rental_id", "customer_id", "car_id", F.col("start").alias("start_date"), F.col("end").alias("end_date"),
            F.col("cost").alias("total_cost"), F.lit("Ongoing").alias("status"))
        ended = closed.select("rental_id", F.when(F.col("action") == "complete", "Completed").otherwise("Cancelled").alias("ended"))
        every = (t["rentals"].unionByName(booked)
                 .join(gone_cars.select(F.col("id").alias("car_id"), F.lit(True).alias("_no_car")), "car_id", "left")
                 .join(gone_people.select(F.col("id").alias("customer_id"), F.lit(True).alias("_no_customer")), "customer_id", "left")
                 .withColumn("_gone", F.coalesce("_no_car", "_no_customer", F.lit(False))))
        kept = (every.where("NOT _gone").join(ended, "rental_id", "left").withColumn("status", F.coalesce("ended", "status"))
                .select(*t["rentals"].columns))
        dropped = every.groupBy("rental_id").agg(F.min("_gone").alias("_gone")).where("_gone")

        earned = ordinal(closed.where("action = 'complete'"), ["pos"], name="place").select(
            (F.col("place") + _largest(t["reward_history"], "history_id")).alias("history_id"), F.col("owner").alias("customer_id"),
            points_for_cost("cost").alias("points_earned"), F.lit("RENTAL").alias("transaction_type"), F.lit(COMPLETION_NOTE).alias("description"),
            F.col("ts").alias("created_at"))
        return {"cars": new_cars, "customers": new_customers, "rentals": kept,
                "payments": t["payments"].join(dropped, "rental_id", "left_anti").select(*t["payments"].columns),
                "reward_history": t["reward_history"].unionByName(earned),
                "customer_points": loyalty.accrue_points(t["customer_points"], earned)}


def replay_requests(tables: dict[str, DataFrame], logs: dict[str, DataFrame]) -> ChangeResult:
    """Apply car, customer and rental requests one after another.

    Requests run by time, then log name, then id, each under the rules of its
    bulk job. New rows get the largest id their table held at first plus the
    request's id. ``outcomes`` has ``log``, ``request_id``, ``outcome`` and, for
    requests that succeeded, the ``id`` of the car, customer or rental.
    """
    run = _Replay(tables, logs)
    changes, before = run.nothing(), None
    while True:
        changes, outcomes = run.turn(changes)
        now = (changes["made"].select("pos", "cost").unionByName(changes["edits"].select("pos"), allowMissingColumns=True)
               .unionByName(changes["people"].select("pos"), allowMissingColumns=True)
               .agg(F.count(F.lit(1)), F.sum(F.xxhash64("pos", "cost").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    valid = reduce(lambda a, b: a | b, [(F.col("log") == log) & F.col("action").isin(*actions) for log, actions in ACTIONS.items()])
    ids = reduce(DataFrame.unionByName, [run.cars.select("pos", "id"), run.customers.select("pos", "id"),
                                         run.closes.select("pos", F.col("rental_id").alias("id")), run.books.select("pos", F.col("rental_id").alias("id"))])
    decided = reduce(DataFrame.unionByName, outcomes).unionByName(run.refused)
    outcome = F.when(F.coalesce(valid, F.lit(False)), F.col("outcome")).otherwise("invalid_action")
    return ChangeResult(
        run.requests.join(decided, "pos", "left").join(ids, "pos", "left").select(
            "log", "request_id", outcome.alias("outcome"), F.when(outcome == "ok", F.col("id")).alias("id")), run.new_tables(changes))
