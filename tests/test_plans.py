"""Physical plans: relational jobs stay in the JVM, scans read only the
needed columns, top-k per key is limited before the shuffle, and no job
builds all pairs of rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rentlane.operators.changes import with_first
from rentlane.plans import loyalty, quality, reports

from .conftest import data_dir

RELATIONAL = {
    **{n: getattr(reports, n) for n in [
        "available_cars", "browse_cars", "fleet_listing", "search_customers", "search_cars",
        "distinct_makes", "search_rentals", "active_rentals", "rental_history",
        "customer_profile_page", "recent_activity", "dashboard_kpis", "monthly_revenue",
        "rental_status_distribution", "popular_cars", "customer_growth",
        "customer_lifetime_value", "monthly_active_renters", "approx_monthly_active_renters",
        "revenue_by_make_month", "top_cars_per_make", "rental_duration_quantiles",
        "fleet_utilization", "car_status_audit", "payment_reconciliation",
        "overlapping_rentals", "approx_popular_cars", "payment_method_mix",
        "cancellation_rate_by_make", "booking_conflicts"]},
    **{n: getattr(quality, n) for n in [
        "duplicate_keys", "orphan_rows", "validate_customers", "validate_cars",
        "validate_bookings", "validate_payments", "match_credentials", "failed_signins"]},
    **{n: getattr(loyalty, n) for n in [
        "loyalty_status", "tier_benefits", "tier_distribution", "recent_rewards",
        "points_balance_history", "loyalty_reconciliation"]},
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(RELATIONAL))
def test_relational_jobs_have_no_python_and_no_pairs(spark, name):
    plan = _plan(RELATIONAL[name](spark, data_dir("sf0.001")))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"]:
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_read_only_needed_columns(spark):
    plan = _plan(reports.monthly_revenue(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["start_date:date,total_cost:decimal(10,2)"]


def test_top_k_per_key_is_limited_before_the_shuffle(spark):
    for df in [loyalty.recent_rewards(spark, data_dir("sf0.001")),
               reports.top_cars_per_make(spark, data_dir("sf0.001"))]:
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregates_are_partial_before_the_shuffle(spark):
    plan = _plan(reports.revenue_by_make_month(spark, data_dir("sf0.001")))
    assert "partial_sum" in plan and "partial_count" in plan


def test_the_join_of_a_very_common_key_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Half of all requests are for car 0.
        requests = spark.range(0, 200_000, numPartitions=8).select(
            F.col("id").alias("request_id"), F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("car_id"),
            F.timestamp_seconds(F.lit(1_750_000_000) - F.col("id")).alias("ts"))
        joined = with_first(requests, F.col("request_id") < 100_000, "car_id", "first")
        rows = joined.toArrow().to_pylist()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(rows) == 200_000
    assert {r["first"]["request_id"] for r in rows if r["car_id"] == 0} == {99_998}
