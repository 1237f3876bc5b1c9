"""Read-only jobs: each reads the stored tables under ``root`` and returns
one report as a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics, catalog, listings, reports
from ..sources.tables import scan_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)


def scan_rentals(spark: SparkSession, root: str) -> DataFrame:
    """The rentals table as stored, in its declared schema."""
    return _t(spark, root, "rentals")


def available_cars(spark: SparkSession, root: str) -> DataFrame:
    return catalog.available_cars(_t(spark, root, "cars"))


def browse_cars(spark: SparkSession, root: str, make: str = "zentra",
                sort: str = "price_asc") -> DataFrame:
    return catalog.browse_cars(_t(spark, root, "cars"), make, sort)


def fleet_listing(spark: SparkSession, root: str) -> DataFrame:
    return catalog.fleet_listing(_t(spark, root, "cars"))


def search_customers(spark: SparkSession, root: str, term: str = "ka") -> DataFrame:
    return catalog.search_customers(_t(spark, root, "customers"), term)


def search_cars(spark: SparkSession, root: str, term: str = "avail") -> DataFrame:
    return catalog.search_cars(_t(spark, root, "cars"), term)


def distinct_makes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.distinct_makes(_t(spark, root, "cars"))


def search_rentals(spark: SparkSession, root: str, term: str = "zephyr") -> DataFrame:
    return listings.search_rentals(_t(spark, root, "rentals"), _t(spark, root, "customers"),
                                   _t(spark, root, "cars"), term)


def active_rentals(spark: SparkSession, root: str) -> DataFrame:
    return listings.active_rentals(_t(spark, root, "rentals"), _t(spark, root, "customers"),
                                   _t(spark, root, "cars"))


def rental_history(spark: SparkSession, root: str) -> DataFrame:
    return listings.rental_history(_t(spark, root, "rentals"), _t(spark, root, "customers"),
                                   _t(spark, root, "cars"))


def customer_profile_page(spark: SparkSession, root: str) -> DataFrame:
    return listings.customer_profile_page(_t(spark, root, "customers"),
                                          _t(spark, root, "rentals"), _t(spark, root, "cars"))


def recent_activity(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return listings.recent_activity(_t(spark, root, "rentals"), _t(spark, root, "customers"),
                                    _t(spark, root, "cars"), n)


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.dashboard_kpis(_t(spark, root, "rentals"), _t(spark, root, "cars"))


def monthly_revenue(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    return reports.monthly_revenue(_t(spark, root, "rentals"), n)


def rental_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.rental_status_distribution(_t(spark, root, "rentals"))


def popular_cars(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return reports.popular_cars(_t(spark, root, "rentals"), _t(spark, root, "cars"), n)


def customer_growth(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    return reports.customer_growth(_t(spark, root, "customers"), n)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_lifetime_value(_t(spark, root, "customers"),
                                             _t(spark, root, "rentals"))


def monthly_active_renters(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_active_renters(_t(spark, root, "rentals"))


def approx_monthly_active_renters(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_monthly_active_renters(_t(spark, root, "rentals"))


def revenue_by_make_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_by_make_month(_t(spark, root, "rentals"), _t(spark, root, "cars"))


def top_cars_per_make(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return analytics.top_cars_per_make(_t(spark, root, "rentals"), _t(spark, root, "cars"), k)


def rental_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rental_duration_quantiles(_t(spark, root, "rentals"),
                                               _t(spark, root, "cars"))


def fleet_utilization(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    return analytics.fleet_utilization(_t(spark, root, "cars"), _t(spark, root, "rentals"), year)


def car_status_audit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.car_status_audit(_t(spark, root, "cars"), _t(spark, root, "rentals"))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_reconciliation(_t(spark, root, "rentals"),
                                            _t(spark, root, "payments"))


def overlapping_rentals(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.overlaps import overlapping_rentals as overlaps
    return overlaps(_t(spark, root, "rentals"))


def approx_popular_cars(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Cars receiving at least ``share`` of all booking requests."""
    from ..sources.tables import read_requests
    return analytics.popular_requested_cars(
        read_requests(spark, root, "rental_requests", "book"), share)


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payments per month and normalised payment method."""
    return analytics.payment_method_mix(_t(spark, root, "payments"))


def cancellation_rate_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled share of rentals per car make."""
    return analytics.cancellation_rate_by_make(_t(spark, root, "rentals"), _t(spark, root, "cars"))


def booking_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Valid booking requests overlapping a non-cancelled rental of the car."""
    from ..operators.overlaps import booking_conflicts as conflicts
    from ..sources.tables import read_requests
    return conflicts(read_requests(spark, root, "rental_requests", "book"),
                     _t(spark, root, "rentals"))


def renter_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of customers by the month in which they first rented."""
    return analytics.renter_retention(_t(spark, root, "rentals"))
