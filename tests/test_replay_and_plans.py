"""The grouped replay equals a day-by-day loop; report plans stay distributed and JVM-side."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderledger.functions.feedtime import instant_to_ntz, is_absent
from orderledger.operators.feed import eligible_orders
from orderledger.operators.imports import ledger_orders, replay_sync_history
from orderledger.plans import ledger_checks
from orderledger.sources.tables import Tables


def test_replay_equals_day_by_day_loop(spark, sf001):
    t = Tables(spark, sf001)
    rows = (
        eligible_orders(t.shop_order_feed)
        .where(F.col("fetched_at") >= F.lit("2025-10-01 00:00:00Z").cast("timestamp"))
        .select("backend_id", "order_no", F.to_date(instant_to_ntz("fetched_at")).alias("day"),
                (~is_absent("cancel_date")).alias("has_cancel"))
        .collect()
    )
    state = {(r.backend_id, int(r.order_key)): r.ledger_cancelled
             for r in ledger_orders(t.sale_order).collect() if r.order_key.isdigit()}
    by_day: dict[dt.date, dict] = {}
    for r in rows:
        by_day.setdefault(r.day, {}).setdefault((r.backend_id, r.order_no), []).append(r.has_cancel)
    expected = set()
    for day in sorted(by_day):
        for key, cancels in by_day[day].items():
            if key not in state:
                expected.add((*key, day, "insert"))
                state[key] = any(cancels)
            elif not state[key] and any(cancels):
                expected.add((*key, day, "cancel"))
                state[key] = True
    got = {(r.backend_id, r.order_no, r.batch_day, r.transition)
           for r in replay_sync_history(t.shop_order_feed, t.sale_order, "2025-10-01").collect()}
    assert got == expected and expected


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf0001):
    df = ledger_checks.run_currency_exposure(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(type" in plan or "PushedFilters: [IsNotNull(date_invoice)" in plan
    assert "invoice_line" not in plan.split("ReadSchema:")[1].split("\n")[0]
