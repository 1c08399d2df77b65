"""Approximate monitors stay within their promised error of the exact answer."""

from __future__ import annotations

from compare import duck
from orderledger.plans.ledger_checks import run_approx_payment_delay_quantiles
from orderledger.plans.shop_sync import run_approx_daily_distinct_items


def test_daily_distinct_items_within_five_percent(spark, sf001):
    got = {r.day: r.distinct_items for r in run_approx_daily_distinct_items(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(con.sql("""
        SELECT CAST(timezone('Asia/Tokyo', timezone('UTC',
                   try_strptime(regist_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR)) AS DATE) AS day,
               count(DISTINCT item_id) AS n
        FROM (SELECT regist_date, unnest(order_details).item_id AS item_id FROM shop_order_feed
              WHERE order_details IS NOT NULL AND order_disp_no IS NOT NULL AND order_disp_no <> ''
                AND send_date IS NOT NULL AND trim(send_date) <> '' AND send_date NOT LIKE '0000-00-00%'
                AND free_item1 IS NOT NULL AND free_item1 <> ''
                AND (is_teiki_header_flg IS NULL OR trim(is_teiki_header_flg) = ''
                     OR TRY_CAST(trim(is_teiki_header_flg) AS INTEGER) = 0))
        WHERE item_id IS NOT NULL AND regist_date IS NOT NULL AND trim(regist_date) <> ''
          AND regist_date NOT LIKE '0000-00-00%'
        GROUP BY 1 HAVING day IS NOT NULL
    """).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n, day
        else:
            assert abs(got[day] - n) <= 0.05 * n, day


def test_payment_delay_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.journal_id: r for r in run_approx_payment_delay_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    delays = {}
    for journal_id, delay in con.sql("""
        SELECT p.journal_id, p.payment_date - i.date_invoice
        FROM (SELECT DISTINCT id, journal_id, payment_date, state, payment_type, unnest(invoice_ids) AS invoice_id FROM payment) p
        JOIN invoice i ON i.id = p.invoice_id
        WHERE p.state = 'posted' AND p.payment_type = 'inbound' AND i.type = 'out_invoice' AND i.date_invoice IS NOT NULL
    """).fetchall():
        delays.setdefault(journal_id, []).append(delay)
    assert set(got) == set(delays)
    for journal_id, values in delays.items():
        values.sort()
        n = len(values)
        row = got[journal_id]
        assert row.pairs == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            exact_rank = max(1, round(q * n))
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (journal_id, q)
