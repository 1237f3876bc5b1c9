"""Approximate reports within their stated error, and the statistics page
against the reports it packs."""

from __future__ import annotations

import math

from rentlane.plans import reports, sources

from .conftest import data_dir


def test_distinct_renters_estimate_within_three_percent(spark):
    folder = data_dir("sf0.1")
    exact = {r.month: r.renters for r in reports.monthly_active_renters(spark, folder).collect()}
    est = {r.month: r.renters_estimate
           for r in reports.approx_monthly_active_renters(spark, folder).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.03 * n


def test_duration_quantiles_within_one_percent_of_rank(spark):
    import duckdb
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT lower(trim(c.make)) AS k, r.end_date - r.start_date AS d
        FROM read_parquet('{folder}/rentals.parquet') r
        JOIN read_parquet('{folder}/cars.parquet') c ON c.car_id = r.car_id
        WHERE r.start_date IS NOT NULL AND r.end_date IS NOT NULL""").fetchall()
    groups = {}
    for k, d in rows:
        groups.setdefault(k, []).append(d)
    got = {r.make_key: r for r in reports.rental_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k].n == n
        for q, v in [(0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)]:
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_statistics_page_packs_the_reports(spark, scratch_dir):
    folder = data_dir("sf0.01")
    page = {r.chart: r for r in sources.statistics_report(
        spark, folder, out_root=f"{scratch_dir}/stats").collect()}
    revenue = reports.monthly_revenue(spark, folder).orderBy("position").collect()
    assert page["revenue"].labels == [r.month for r in revenue]
    assert page["revenue"].data == [None if r.revenue is None else float(r.revenue)
                                    for r in revenue]
    popular = reports.popular_cars(spark, folder).orderBy("rank").collect()
    assert page["popular_cars"].labels == [r.car for r in popular]
    status = {r.status: r["count"] for r in reports.rental_status_distribution(spark, folder)
              .collect()}
    assert dict(zip(page["status"].labels, page["status"].data)) == \
        {k: float(v) for k, v in status.items()}
    import json
    for chart in page.values():
        obj = json.loads(chart.json)
        assert obj["labels"] == list(chart.labels) and obj["data"] == list(chart.data)
