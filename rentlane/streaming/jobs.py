"""Streaming jobs over request logs landing as files.

Each job reads what has landed in its folder since its last run, as one
micro-batch or, with the file source's limits among its ``options``, as several
that a batch can hold. It keeps its state in a checkpoint under ``out_root``
and writes through a sink whose commits are tied to that checkpoint, so a
stopped job restarted on the same ``out_root`` resumes without losing or
repeating output. ``trigger(availableNow=True)`` processes what has landed
and stops, which suits scheduled runs.

What a job remembers grows with all that ever arrived, so it is kept on disk: a
micro-batch then costs what it holds, not what came before it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from .. import schemas
from ..functions.expr import hour_start, points_for_cost, tier_of
from ..operators.retrieval import answer_messages
from .lifecycle import OUTCOME, first_new_rental, named_bookings, open_rentals, rental_lifecycle


def _source(spark: SparkSession, glob: str, schema, options: dict[str, str] | None = None) -> DataFrame:
    return spark.readStream.options(**(options or {})).schema(schema).parquet(glob)


#: Which class keeps a stream's state.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on disk, without looking each key up once more to count them.
ON_DISK = {STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
           "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


def _process(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process what has landed. State goes to disk unless the session names a
    store; a checkpoint keeps the store that it began with."""
    own = {} if spark.conf.get(STATE_STORE, None) else {k: v for k, v in ON_DISK.items() if spark.conf.get(k, None) is None}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        for key in own:
            spark.conf.unset(key)


def run_rental_lifecycle(spark: SparkSession, landing: str, tables: dict[str, DataFrame],
                         out_root: str, options: dict[str, str] | None = None) -> str:
    """Apply the landed rental requests; outcomes go to ``out_root``/outcomes.

    What the stream joins with is derived from the stored tables and the
    landed log at every start, into a folder of that run's own.
    """
    seed = f"{out_root}/seed/{uuid.uuid4().hex[:12]}"
    offset = first_new_rental(tables["rentals"])
    log = spark.read.schema(schemas.RENTAL_REQUESTS).parquet(landing)
    open_rentals(tables["rentals"], tables["customers"]).write.parquet(f"{seed}/open_rentals")
    named_bookings(log, offset).write.parquet(f"{seed}/named_bookings")
    requests = _source(spark, landing, schemas.RENTAL_REQUESTS, options)
    out = rental_lifecycle(requests, tables["cars"], tables["customers"],
                           spark.read.parquet(f"{seed}/open_rentals"), spark.read.parquet(f"{seed}/named_bookings"), offset)
    _process(spark, out.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out_root}/checkpoints/lifecycle")
             .option("path", f"{out_root}/outcomes"))
    return f"{out_root}/outcomes"


def _latest_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the newest micro-batch that wrote each key."""
    w = Window.partitionBy(*key)
    return (df.withColumn("_last", F.max("batch_id").over(w))
            .filter(F.col("batch_id") == F.col("_last")).drop("_last", "batch_id"))


def run_loyalty_balances(spark: SparkSession, outcomes: str, out_root: str) -> str:
    """Running points and completions per customer from the ok completions of
    the lifecycle sink. Each micro-batch writes the updated customers under
    ``updates/batch_id=N`` (rewritten whole if the batch is replayed)."""
    stream = _source(spark, outcomes, OUTCOME)
    earned = (stream.filter((F.col("action") == "complete") & (F.col("outcome") == "ok")
                            & F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.sum(points_for_cost("total_cost")).alias("earned"),
                   F.count(F.lit(1)).alias("completions")))
    target = f"{out_root}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    _process(spark, earned.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_root}/checkpoints/loyalty"))
    return target


def loyalty_balances(spark: SparkSession, updates: str, customer_points: DataFrame) -> DataFrame:
    """Opening balances plus the latest running totals of the stream."""
    try:
        latest = _latest_per_key(spark.read.parquet(updates), ["customer_id"])
    except AnalysisException:
        latest = spark.createDataFrame([], "customer_id bigint, earned bigint, completions bigint")
    opening = customer_points.select("customer_id", F.col("points").alias("_open"))
    x = opening.join(latest, "customer_id", "full_outer")
    points = (F.coalesce("_open", F.lit(0)) + F.coalesce("earned", F.lit(0))).cast("bigint")
    return x.select("customer_id", points.alias("points"), tier_of(points).alias("tier"),
                    F.coalesce("completions", F.lit(0)).cast("bigint").alias("completions"))


def run_booking_demand(spark: SparkSession, landing: str, out_root: str,
                       options: dict[str, str] | None = None) -> str:
    """Hourly booking demand. Each micro-batch of de-duplicated book requests
    adds its partial counts per (hour, car) and per (hour, customer) under its
    batch id; ``booking_demand`` merges the partials. Late rows add to their
    own hour whenever they arrive, so none is dropped, and a replayed batch
    rewrites only its own partials. Every request id is remembered."""
    stream = _source(spark, landing, schemas.RENTAL_REQUESTS, options)
    books = (stream.filter(F.col("action") == "book")
             .select("request_id", "ts", "car_id", "customer_id")
             .dropDuplicates(["request_id"])
             .withColumn("window_start", hour_start("ts")))
    partials = f"{out_root}/partials"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # both writes share the stateful step
        (batch.groupBy("window_start", "car_id").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{partials}/cars/batch_id={batch_id}"))
        (batch.filter(F.col("customer_id").isNotNull())
         .groupBy("window_start", "customer_id").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{partials}/customers/batch_id={batch_id}"))
        batch.unpersist()

    _process(spark, books.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_root}/checkpoints/demand"))
    return partials


def hourly_demand(rows: DataFrame) -> DataFrame:
    """Per hour: requests, distinct cars and customers, and the share of the
    busiest car, from request rows (window_start, car_id, customer_id)."""
    cars = rows.groupBy("window_start", "car_id").agg(F.count(F.lit(1)).alias("n"))
    customers = (rows.filter(F.col("customer_id").isNotNull())
                 .groupBy("window_start", "customer_id").agg(F.count(F.lit(1)).alias("n")))
    return _merge_demand(cars, customers)


def _merge_demand(cars: DataFrame, customers: DataFrame) -> DataFrame:
    """Hourly figures from counts per (hour, car) and per (hour, customer).
    Each input has at most one row per key and task, so a hot car or hour
    adds little to the shuffle."""
    per_car = cars.groupBy("window_start", "car_id").agg(F.sum("n").alias("n"))
    per_hour = per_car.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count("car_id").alias("cars"),
        F.max(F.when(F.col("car_id").isNotNull(), F.col("n"))).alias("_top"))
    people = (customers.select("window_start", "customer_id").distinct()
              .groupBy("window_start").agg(F.count(F.lit(1)).alias("customers")))
    x = per_hour.join(people, "window_start", "left")
    return x.select("window_start", "requests", F.col("cars").cast("bigint"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    (F.coalesce("_top", F.lit(0)) / F.col("requests")).alias("hot_share"))


def booking_demand(spark: SparkSession, partials: str) -> DataFrame:
    """The hourly figures over every micro-batch written so far."""
    cars = spark.read.parquet(f"{partials}/cars").drop("batch_id")
    customers = spark.read.parquet(f"{partials}/customers").drop("batch_id")
    return _merge_demand(cars, customers)


def run_chat_answers(spark: SparkSession, landing: str, knowledge_base: DataFrame,
                     out_root: str, options: dict[str, str] | None = None) -> str:
    """Answer each landed chat message against a fixed FAQ. Stateless: every
    micro-batch is answered as a batch and written under its batch id."""
    stream = _source(spark, landing, schemas.CHAT_MESSAGES, options)
    target = f"{out_root}/answers"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (answer_messages(batch, knowledge_base)
         .write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}"))

    _process(spark, stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_root}/checkpoints/answers"))
    return target


def run_chat_sessions(spark: SparkSession, landing: str, knowledge_base: DataFrame,
                      out_root: str, options: dict[str, str] | None = None) -> str:
    """Running counts of each chat session's messages and their outcomes. Each
    micro-batch writes the sessions that got messages under
    ``sessions/batch_id=N`` (rewritten whole if the batch is replayed)."""
    answers = answer_messages(_source(spark, landing, schemas.CHAT_MESSAGES, options), knowledge_base)
    counts = answers.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("outcome") == "answered").alias("answered"),
        F.count_if(F.col("outcome") == "fallback").alias("fallback"))
    target = f"{out_root}/sessions"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    _process(spark, counts.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_root}/checkpoints/sessions"))
    return target


def chat_sessions(spark: SparkSession, sessions: str) -> DataFrame:
    """Each session as it stands: its messages and the shares that were
    answered and sent to the fallback; empty messages are neither."""
    latest = _latest_per_key(spark.read.parquet(sessions), ["session_id"])
    return latest.select("session_id", "messages", (F.col("answered") / F.col("messages")).alias("answered_share"),
                         (F.col("fallback") / F.col("messages")).alias("fallback_share"))
