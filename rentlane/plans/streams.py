"""Streaming jobs run over the stored request logs: each log is landed once, as
consecutive time slices, its stream takes a slice per micro-batch, and the final
result is read from the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir
from ..sources.tables import scan_table
from ..streaming import jobs
from ..streaming.replay import SLICE_ROWS, land_in_order, one_slice

LIFECYCLE_COLUMNS = ["request_id", "action", "outcome", "rental_id"]


def _tables(spark, root, *names):
    return {n: scan_table(spark, root, n) for n in names}


def _landed(spark: SparkSession, root: str, log: str, out_root: str, slice_rows: int) -> str:
    order = ("ts", "message_id" if log == "chat_messages" else "request_id")
    return land_in_order(scan_table(spark, root, log), f"{out_root}/landing", f"{out_root}/staging", slice_rows, order)


def stream_rental_lifecycle(spark: SparkSession, root: str, out_root: str | None = None,
                            slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Outcome of every rental request applied as a stream, per car in order."""
    out_root = out_root or new_work_dir(spark, "lifecycle")
    landed = _landed(spark, root, "rental_requests", out_root, slice_rows)
    outcomes = jobs.run_rental_lifecycle(spark, landed, _tables(spark, root, "cars", "customers", "rentals"), out_root, one_slice(slice_rows))
    return spark.read.parquet(outcomes).select(*LIFECYCLE_COLUMNS)


def stream_loyalty_balances(spark: SparkSession, root: str, out_root: str | None = None,
                            slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Balances and tiers from the stream's completions on top of the stored
    opening balances."""
    out_root = out_root or new_work_dir(spark, "loyalty-stream")
    landed = _landed(spark, root, "rental_requests", out_root, slice_rows)
    tables = _tables(spark, root, "cars", "customers", "rentals", "customer_points")
    outcomes = jobs.run_rental_lifecycle(spark, landed, tables, out_root, one_slice(slice_rows))
    return jobs.loyalty_balances(spark, jobs.run_loyalty_balances(spark, outcomes, out_root), tables["customer_points"])


def stream_booking_demand(spark: SparkSession, root: str, out_root: str | None = None,
                          slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Hourly booking demand from the request stream, late rows included."""
    out_root = out_root or new_work_dir(spark, "demand")
    landed = _landed(spark, root, "rental_requests", out_root, slice_rows)
    return jobs.booking_demand(spark, jobs.run_booking_demand(spark, landed, out_root, one_slice(slice_rows)))


def stream_answers(spark: SparkSession, root: str, out_root: str | None = None,
                   slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Reply to every chat message of the message stream from the FAQ."""
    out_root = out_root or new_work_dir(spark, "answers")
    landed = _landed(spark, root, "chat_messages", out_root, slice_rows)
    target = jobs.run_chat_answers(spark, landed, scan_table(spark, root, "knowledge_base"), out_root, one_slice(slice_rows))
    return spark.read.parquet(target).drop("batch_id")


def stream_chat_sessions(spark: SparkSession, root: str, out_root: str | None = None,
                         slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per chat session, the messages so far and the shares that were answered
    and sent to the fallback, updated as messages arrive."""
    out_root = out_root or new_work_dir(spark, "sessions")
    landed = _landed(spark, root, "chat_messages", out_root, slice_rows)
    faq = scan_table(spark, root, "knowledge_base")
    return jobs.chat_sessions(spark, jobs.run_chat_sessions(spark, landed, faq, out_root, one_slice(slice_rows)))
