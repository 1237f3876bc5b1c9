"""Dashboard and statistics reports.

Revenue counts every rental of every status, booked to its start month.
"Latest n months" means the n greatest months that have data, with gaps
left unfilled. Every aggregate is a partial (map-side) aggregate followed by
a small final one; top-k reports keep only k rows per task before the
exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expr import ci_equals, concat_space, month_of
from ..schemas import RENTAL_STATUSES

MONEY_SUM = T.DecimalType(20, 2)


def _zero_money():
    return F.lit(0).cast(MONEY_SUM)


def _limited_position(df: DataFrame, order, n: int, name: str = "position") -> DataFrame:
    """Keep the first n rows in ``order`` and number them 1..n.

    ``orderBy().limit()`` is a per-task top-k, so only n rows per task reach
    the single final task, and the window then sees at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def dashboard_kpis(rentals: DataFrame, cars: DataFrame) -> DataFrame:
    """One row: total revenue over all rentals, ongoing rentals, available
    cars and fleet size. Revenue is 0.00 when there is none."""
    car_counts = cars.agg(
        F.count_if(ci_equals("status", "Available")).alias("available_cars"),
        F.count(F.lit(1)).alias("total_cars"))
    return rentals.agg(
        F.coalesce(F.sum("total_cost"), _zero_money()).cast(MONEY_SUM).alias("total_revenue"),
        F.count_if(ci_equals("status", "Ongoing")).alias("active_rentals"),
    ).select("total_revenue", "active_rentals",
             car_counts.select("available_cars").scalar().alias("available_cars"),
             car_counts.select("total_cars").scalar().alias("total_cars"))


def monthly_revenue(rentals: DataFrame, n: int = 12) -> DataFrame:
    """Revenue per start month for the latest ``n`` months that have rentals.

    Rentals without a start date form a null month that ranks below every
    other. ``position`` 1 is the newest month.
    """
    per_month = (rentals.groupBy(month_of("start_date").alias("month"))
                 .agg(F.sum("total_cost").cast(MONEY_SUM).alias("revenue")))
    out = _limited_position(per_month, [F.col("month").desc_nulls_last()], n)
    return out.withColumn("position", F.col("position").cast("int"))


def canonical_rental_status(status="status"):
    """Ongoing, Completed or Cancelled in declared spelling when the value is
    one of them ignoring case, else the value in lower case."""
    c = F.col(status) if isinstance(status, str) else status
    expr = F.lower(c)
    for name in RENTAL_STATUSES:
        expr = F.when(F.lower(c) == name.lower(), F.lit(name)).otherwise(expr)
    return expr


def rental_status_distribution(rentals: DataFrame) -> DataFrame:
    """Number of rentals per status, statuses differing only in case merged."""
    return (rentals.groupBy(canonical_rental_status().alias("status"))
                   .agg(F.count(F.lit(1)).alias("count")))


def popular_cars(rentals: DataFrame, cars: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most-rented cars over all rentals, ties to the lower car id.

    Counts are aggregated before the join, so only one row per car meets the
    car table.
    """
    counts = (rentals.filter(F.col("car_id").isNotNull())
              .groupBy("car_id").agg(F.count(F.lit(1)).alias("rental_count")))
    joined = counts.join(cars.select("car_id", concat_space("make", "model").alias("car")),
                         "car_id")
    out = _limited_position(joined.select("car_id", "car", "rental_count"),
                            [F.col("rental_count").desc(), F.col("car_id").asc()], n, "rank")
    return out.withColumn("rank", F.col("rank").cast("int"))


def customer_growth(customers: DataFrame, n: int = 12) -> DataFrame:
    """New accounts per sign-up month for the latest ``n`` months.

    Returns no rows when the customer table has no sign-up time column.
    """
    schema = "month string, new_customers bigint, position int"
    if "created_at" not in customers.columns:
        return customers.sparkSession.createDataFrame([], schema)
    per_month = (customers.groupBy(month_of("created_at").alias("month"))
                 .agg(F.count(F.lit(1)).alias("new_customers")))
    out = _limited_position(per_month, [F.col("month").desc_nulls_last()], n)
    return out.withColumn("position", F.col("position").cast("int"))


def chart_series(name: str, df: DataFrame, order_col: str, label: str, value: str) -> DataFrame:
    """Pack a small report (at most a dozen rows) into one row of aligned
    ``labels`` and ``data`` arrays in ``order_col`` order; no rows gives
    empty arrays."""
    packed = df.agg(F.array_sort(F.collect_list(F.struct(
        F.col(order_col).alias("o"), F.col(label).cast("string").alias("l"),
        F.col(value).cast("double").alias("v")))).alias("pts"))
    return packed.select(
        F.lit(name).alias("chart"),
        F.transform("pts", lambda p: p["l"]).alias("labels"),
        F.transform("pts", lambda p: p["v"]).alias("data"))


def statistics_report(rentals: DataFrame, cars: DataFrame, customers: DataFrame) -> DataFrame:
    """The statistics page: four charts as aligned label and value arrays and
    their JSON form. Every chart holds a bounded report (12, 5 or a handful
    of rows), so packing each into one array is cheap."""
    status = rental_status_distribution(rentals)
    charts = [
        chart_series("revenue", monthly_revenue(rentals), "position", "month", "revenue"),
        chart_series("status", status.withColumn("o", F.col("status")), "o", "status", "count"),
        chart_series("popular_cars", popular_cars(rentals, cars), "rank", "car", "rental_count"),
        chart_series("customer_growth", customer_growth(customers), "position", "month",
               "new_customers"),
    ]
    out = charts[0]
    for c in charts[1:]:
        out = out.unionByName(c)
    return out.withColumn("json", F.to_json(F.struct("labels", "data"),
                                            {"ignoreNullFields": "false"}))
