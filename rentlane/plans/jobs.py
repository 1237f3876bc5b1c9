"""Catalogue of runnable jobs: name -> function of (spark, root).

``root`` is the folder holding the tables as ``NAME.parquet``. Jobs that
change tables write their new tables under a fresh folder in the session's
shared work folder and return their per-request outcomes.
"""

from __future__ import annotations

from . import changes, loyalty, quality, reports, retrieval, sources, streams

JOBS = {
    "scan_rentals": reports.scan_rentals,
    "available_cars": reports.available_cars,
    "browse_cars": reports.browse_cars,
    "fleet_listing": reports.fleet_listing,
    "search_customers": reports.search_customers,
    "search_cars": reports.search_cars,
    "distinct_makes": reports.distinct_makes,
    "search_rentals": reports.search_rentals,
    "active_rentals": reports.active_rentals,
    "rental_history": reports.rental_history,
    "customer_profile_page": reports.customer_profile_page,
    "recent_activity": reports.recent_activity,
    "dashboard_kpis": reports.dashboard_kpis,
    "monthly_revenue": reports.monthly_revenue,
    "rental_status_distribution": reports.rental_status_distribution,
    "popular_cars": reports.popular_cars,
    "customer_growth": reports.customer_growth,
    "customer_lifetime_value": reports.customer_lifetime_value,
    "monthly_active_renters": reports.monthly_active_renters,
    "approx_monthly_active_renters": reports.approx_monthly_active_renters,
    "revenue_by_make_month": reports.revenue_by_make_month,
    "top_cars_per_make": reports.top_cars_per_make,
    "rental_duration_quantiles": reports.rental_duration_quantiles,
    "fleet_utilization": reports.fleet_utilization,
    "car_status_audit": reports.car_status_audit,
    "payment_reconciliation": reports.payment_reconciliation,
    "overlapping_rentals": reports.overlapping_rentals,
    "approx_popular_cars": reports.approx_popular_cars,
    "payment_method_mix": reports.payment_method_mix,
    "cancellation_rate_by_make": reports.cancellation_rate_by_make,
    "booking_conflicts": reports.booking_conflicts,
    "renter_retention": reports.renter_retention,
    "seed_store": sources.seed_store,
    "export_json": sources.export_json,
    "statistics_report": sources.statistics_report,
    "nearest_neighbor": retrieval.nearest_neighbor,
    "approx_nearest_neighbor": retrieval.approx_nearest_neighbor,
    "embed_texts": retrieval.embed_texts,
    "answer_messages": retrieval.answer_messages,
    "faq_gaps": retrieval.faq_gaps,
    "stream_chat_sessions": streams.stream_chat_sessions,
    "stream_rental_lifecycle": streams.stream_rental_lifecycle,
    "stream_loyalty_balances": streams.stream_loyalty_balances,
    "stream_booking_demand": streams.stream_booking_demand,
    "stream_answers": streams.stream_answers,
    "conform_tables": quality.conform_tables,
    "load_raw_tables": quality.load_raw_tables,
    "duplicate_keys": quality.duplicate_keys,
    "orphan_rows": quality.orphan_rows,
    "validate_customers": quality.validate_customers,
    "validate_cars": quality.validate_cars,
    "validate_bookings": quality.validate_bookings,
    "validate_payments": quality.validate_payments,
    "match_credentials": quality.match_credentials,
    "failed_signins": quality.failed_signins,
    "loyalty_status": loyalty.loyalty_status,
    "tier_benefits": loyalty.tier_benefits,
    "tier_distribution": loyalty.tier_distribution,
    "recent_rewards": loyalty.recent_rewards,
    "points_balance_history": loyalty.points_balance_history,
    "loyalty_reconciliation": loyalty.loyalty_reconciliation,
    "init_points": loyalty.init_points,
    "accrue_points": loyalty.accrue_points,
    "reward_ledger": loyalty.reward_ledger,
    "rewards_page": loyalty.rewards_page,
    "book_rentals": changes.book_rentals,
    "complete_rentals": changes.complete_rentals,
    "cancel_rentals": changes.cancel_rentals,
    "register_customers": changes.register_customers,
    "update_customers": changes.update_customers,
    "delete_customers": changes.delete_customers,
    "add_cars": changes.add_cars,
    "update_cars": changes.update_cars,
    "delete_cars": changes.delete_cars,
    "merge_duplicate_customers": changes.merge_duplicate_customers,
    "replay_requests": changes.replay_requests,
    "quote_rentals": changes.quote_rentals,
    "insert_ignore": changes.insert_ignore,
    "assign_ids": changes.assign_ids,
}
