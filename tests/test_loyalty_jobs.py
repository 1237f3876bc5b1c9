"""Loyalty jobs that write tables: idempotence and the rewards page."""

from __future__ import annotations

import datetime as dt
import os

from rentlane.operators import loyalty
from rentlane.plans import loyalty as jobs
from rentlane.sources.store import read_back
from rentlane.sources.tables import scan_table

from .conftest import data_dir


def test_reward_ledger_second_run_adds_nothing(spark, scratch_dir):
    folder = data_dir("odd")
    out = os.path.join(scratch_dir, "ledger-odd")
    added = jobs.reward_ledger(spark, folder, out_root=out)
    assert added.count() > 0
    ledger = read_back(spark, out, "reward_history")
    again = loyalty.reward_ledger(scan_table(spark, folder, "rentals"), ledger,
                                  scan_table(spark, folder, "customers"))
    assert again.count() == 0


def test_init_points_is_idempotent(spark, scratch_dir):
    folder = data_dir("odd")
    out = os.path.join(scratch_dir, "init-odd")
    first = jobs.init_points(spark, folder, out_root=out)
    customers = scan_table(spark, folder, "customers")
    second = loyalty.init_points(customers, first, dt.datetime(2026, 1, 1))
    assert second.count() == first.count()
    missing = customers.join(first, "customer_id", "left_anti").count()
    assert missing == 0


def test_rewards_page_matches_status_and_recent_rows(spark, scratch_dir):
    folder = data_dir("odd")
    page = {r.customer_id: r for r in
            jobs.rewards_page(spark, folder, out_root=os.path.join(scratch_dir, "page")).collect()}
    status = {r.customer_id: r for r in jobs.loyalty_status(spark, folder).collect()}
    recent = {}
    for r in jobs.recent_rewards(spark, folder).collect():
        recent.setdefault(r.customer_id, []).append((r.position, r.history_id))
    assert set(page) == set(status)
    for cid, row in page.items():
        s = status[cid]
        assert (row.points, row.tier, row.next_tier_points) == (s.points, s.tier,
                                                                  s.next_tier_points)
        want = [h for _, h in sorted(recent.get(cid, []))]
        assert [e.history_id for e in row.recent] == want
