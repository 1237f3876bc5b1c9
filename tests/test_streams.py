"""Streaming jobs: outcomes against the sequential model, restart from the
checkpoint, and the hourly figures against a batch recomputation."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from rentlane import schemas
from rentlane.functions.expr import hour_start
from rentlane.plans import streams
from rentlane.sources.tables import read_requests, scan_table
from rentlane.streaming import jobs, lifecycle, replay
from rentlane.streaming.replay import land_in_order

from . import sequential_model as model
from .conftest import data_dir


def test_lifecycle_matches_sequential_model(spark, scratch_dir):
    folder = data_dir("odd")
    out = streams.stream_rental_lifecycle(spark, folder, os.path.join(scratch_dir, "life-odd"))
    got = {r.request_id: (r.action, r.outcome, r.rental_id) for r in out.collect()}
    assert got == model.lifecycle(folder)


def test_lifecycle_in_slices_matches_sequential_model(spark, scratch_dir):
    folder = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "life-slices")
    out = streams.stream_rental_lifecycle(spark, folder, root, slice_rows=600)
    slices = len(os.listdir(os.path.join(root, "landing")))
    assert slices > 2
    assert len([n for n in os.listdir(os.path.join(root, "checkpoints", "lifecycle", "commits")) if n.isdigit()]) >= slices
    assert out.count() == out.select("request_id").distinct().count()
    assert {r.request_id: (r.action, r.outcome, r.rental_id) for r in out.collect()} == model.lifecycle(folder)


def test_closing_follows_the_rental_not_the_carried_car(spark, scratch_dir):
    # Made-up tables: the stored rental 5 is on car 1; requests carry car 2.
    root = os.path.join(scratch_dir, "life-cars")
    ts = dt.datetime(2025, 7, 1)
    row = lambda i, action, car, rental: (i, ts + dt.timedelta(minutes=i), action, 9, car, rental,
                                          "2025-07-02", "2025-07-04", None, None, None, None)
    requests = [row(1, "book", 2, None), row(2, "book", 2, None), row(3, "cancel", 1, 6),
                row(4, "book", 2, None), row(5, "complete", 2, 5), row(6, "book", 1, None)]
    tables = {
        "rental_requests": spark.createDataFrame(requests, schemas.RENTAL_REQUESTS),
        "cars": spark.createDataFrame([(1, "Rented", 10), (2, "Available", 10)], "car_id long, status string, price_per_day int"),
        "customers": spark.createDataFrame([(9,)], "customer_id long"),
        "rentals": spark.createDataFrame([(5, 9, 1, "Ongoing", 20)],
                                         "rental_id long, customer_id long, car_id long, status string, total_cost int")}
    tables["cars"] = tables["cars"].withColumn("price_per_day", F.col("price_per_day").cast("decimal(10,2)"))
    tables["rentals"] = tables["rentals"].withColumn("total_cost", F.col("total_cost").cast("decimal(10,2)"))
    landed = land_in_order(tables["rental_requests"], f"{root}/landing", f"{root}/staging")
    out = jobs.run_rental_lifecycle(spark, landed, tables, root)
    got = {r.request_id: (r.outcome, r.rental_id) for r in spark.read.parquet(out).collect()}
    assert got == {1: ("ok", 6), 2: ("car_unavailable", None), 3: ("ok", 6), 4: ("ok", 9), 5: ("ok", 5), 6: ("ok", 11)}


def test_a_log_lands_whole_and_in_order_of_time(spark, scratch_dir):
    log = scan_table(spark, data_dir("odd"), "rental_requests")
    root = os.path.join(scratch_dir, "in-order")
    land_in_order(log, f"{root}/landing", f"{root}/staging", slice_rows=4000)
    folders = sorted(os.listdir(f"{root}/landing"))
    slices = [spark.read.parquet(f"{root}/landing/{f}") for f in folders]
    assert len(folders) > 3 and sum(s.count() for s in slices) == log.count()
    spans = [s.agg(F.min("ts"), F.max("ts")).first() for s in slices]
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    files = [[n for n in os.listdir(f"{root}/landing/{f}") if n.endswith(".parquet")] for f in folders]
    assert all(len(n) == 1 for n in files)
    arrived = [os.stat(f"{root}/landing/{f}/{n[0]}").st_mtime_ns for f, n in zip(folders, files)]
    assert arrived == sorted(arrived)


def test_a_micro_batch_takes_all_files_of_one_slice(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(replay, "FILE_ROWS", 200)
    folder, root = data_dir("sf0.001"), os.path.join(scratch_dir, "life-files")
    out = streams.stream_rental_lifecycle(spark, folder, root, slice_rows=600)
    landed = [os.path.join(root, "landing", f) for f in os.listdir(os.path.join(root, "landing"))]
    assert len(landed) > 2 and {sum(n.endswith(".parquet") for n in os.listdir(f)) for f in landed} == {3}
    assert {r.request_id: (r.action, r.outcome, r.rental_id) for r in out.collect()} == model.lifecycle(folder)


def test_many_cars_share_few_groups(spark):
    ids = spark.range(1, 20001)
    requests = ids.selectExpr("id AS request_id", "TIMESTAMP_NTZ'2025-07-01' AS ts", "'book' AS action", "1L AS customer_id", "id AS car_id",
                              "CAST(NULL AS LONG) AS rental_id", "'2025-07-02' AS start_date", "'2025-07-04' AS end_date")
    cars = ids.selectExpr("id AS car_id", "'Available' AS status", "CAST(10 AS DECIMAL(10,2)) AS price_per_day")
    customers = spark.range(1, 2).withColumnRenamed("id", "customer_id")
    stored = spark.createDataFrame([], "rental_id long, stored_car long, owner long, stored_cost decimal(10,2), owner_known boolean")
    booked = spark.createDataFrame([], "rental_id long, booked_car long")
    x = lifecycle.prepare(requests, cars, customers, stored, booked, 0)
    assert x.where("decided IS NULL").count() == 20000
    assert x.select("group").distinct().count() <= lifecycle.GROUPS


def test_balances_are_kept_on_disk_while_the_session_stays_as_it_was(spark, scratch_dir):
    root = os.path.join(scratch_dir, "loyal-disk")
    streams.stream_loyalty_balances(spark, data_dir("sf0.001"), root)
    for job in ("lifecycle", "loyalty"):
        with open(os.path.join(root, "checkpoints", job, "offsets", "0")) as f:
            assert "RocksDBStateStoreProvider" in f.read()
    assert spark.conf.get(jobs.STATE_STORE, None) is None


def test_late_rows_are_kept_and_restarts_count_once(spark, scratch_dir):
    folder = data_dir("sf0.001")
    log = scan_table(spark, folder, "rental_requests").persist()
    cuts = log.agg(F.percentile_approx(F.unix_micros(F.col("ts").cast("timestamp")), [0.3, 0.6])).first()[0]
    age = F.unix_micros(F.col("ts").cast("timestamp"))
    parts = [log.filter(age >= cuts[1]), log.filter((age >= cuts[0]) & (age < cuts[1])), log.filter(age < cuts[0])]
    root = os.path.join(scratch_dir, "late")
    tables = {n: scan_table(spark, folder, n) for n in ("cars", "customers", "rentals", "customer_points")}
    for i, part in enumerate(parts):  # the oldest rows land last
        part.write.parquet(f"{root}/landing/slice-{i}")
        outcomes = jobs.run_rental_lifecycle(spark, f"{root}/landing/*", tables, root)
        updates = jobs.run_loyalty_balances(spark, outcomes, root)
        partials = jobs.run_booking_demand(spark, f"{root}/landing/*", root)
    requests = log.select("request_id").distinct().count()
    out = spark.read.parquet(outcomes)
    assert out.count() == out.select("request_id").distinct().count() == requests
    books = read_requests(spark, folder, "rental_requests", "book").withColumn("window_start", hour_start("ts"))
    assert sorted(jobs.booking_demand(spark, partials).collect()) == sorted(jobs.hourly_demand(books).collect())
    done = out.filter("action = 'complete' and outcome = 'ok'")
    balances = jobs.loyalty_balances(spark, updates, tables["customer_points"])
    assert balances.agg(F.sum("completions")).first()[0] == done.filter("customer_id is not null").count()


def test_loyalty_stream_adds_completions_to_opening_balances(spark, scratch_dir):
    folder = data_dir("odd")
    got = {r.customer_id: (r.points, r.tier, r.completions) for r in
           streams.stream_loyalty_balances(spark, folder,
                                           os.path.join(scratch_dir, "loyal-odd")).collect()}
    completions = []
    model.lifecycle(folder, completions)
    earned, count = {}, {}
    for owner, cost in completions:
        earned[owner] = earned.get(owner, 0) + int(cost / 100)
        count[owner] = count.get(owner, 0) + 1
    opening = {r["customer_id"]: r["points"] for r in model.rows(folder, "customer_points")}
    for cid, n in count.items():
        total = (opening.get(cid) or 0) + earned[cid]
        tier = "Gold" if total >= 1000 else "Silver" if total >= 500 else "Bronze"
        assert got[cid] == (total, tier, n)
    assert set(got) == set(opening) | set(count)


def test_booking_demand_matches_a_plain_count(spark, scratch_dir):
    folder = data_dir("odd")
    got = {r.window_start: r for r in streams.stream_booking_demand(spark, folder, os.path.join(scratch_dir, "demand-odd")).collect()}
    books = {r["request_id"]: r for r in model.rows(folder, "rental_requests") if r["action"] == "book"}
    hours = {}
    for r in books.values():
        hours.setdefault(r["ts"].replace(minute=0, second=0, microsecond=0), []).append(r)
    assert set(got) == set(hours)
    for hour, rows in hours.items():
        cars = Counter(r["car_id"] for r in rows if r["car_id"] is not None)
        people = {r["customer_id"] for r in rows} - {None}
        top = max(cars.values(), default=0) / len(rows)
        assert tuple(got[hour])[1:] == (len(rows), len(cars), len(people), top)


def test_stream_answers_match_batch_answers(spark, scratch_dir):
    from rentlane.operators.retrieval import answer_messages
    folder = data_dir("odd")
    got = streams.stream_answers(spark, folder, os.path.join(scratch_dir, "answers-odd"))
    want = answer_messages(scan_table(spark, folder, "chat_messages"),
                           scan_table(spark, folder, "knowledge_base"))
    cols = ["message_id", "outcome", "reply"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    # Several micro-batches, so most sessions are updated more than once.
    sessions = streams.stream_chat_sessions(spark, folder, os.path.join(scratch_dir, "sessions-odd"), slice_rows=700)
    expected = {}
    for r in want.collect():
        expected.setdefault(r.session_id, []).append(r.outcome)
    assert {r.session_id: tuple(r)[1:] for r in sessions.collect()} == {
        k: (len(v), v.count("answered") / len(v), v.count("fallback") / len(v)) for k, v in expected.items()}


def test_chat_sessions_resume_and_count_each_message_once(spark, scratch_dir):
    folder, root = data_dir("odd"), os.path.join(scratch_dir, "sessions-resumed")
    log, faq = scan_table(spark, folder, "chat_messages"), scan_table(spark, folder, "knowledge_base")
    for i in range(3):  # the job stops after each part and starts again on the next
        log.filter(F.pmod("message_id", F.lit(3)) == i).write.parquet(f"{root}/landing/part-{i}")
        sessions = jobs.run_chat_sessions(spark, f"{root}/landing/*", faq, root)
    sessions = jobs.run_chat_sessions(spark, f"{root}/landing/*", faq, root)  # nothing new
    got = {r.session_id: r.messages for r in jobs.chat_sessions(spark, sessions).collect()}
    assert got == {r.session_id: r["count"] for r in log.groupBy("session_id").count().collect()}
