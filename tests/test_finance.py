"""Settlement against a plain loop, and price periods under any order of polls. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random


from builders import d, table, utc
from orderledger.operators.item_prices import item_price_history
from orderledger.operators.settlement import allocate, settlement_links


def plain_loop(payments, invoices):
    unpaid = {i["id"]: i["amount_total"] for i in invoices if i["type"] == "out_invoice" and i["state"] == "open"}
    dates = {i["id"]: (i["date_invoice"] is None, i["date_invoice"] or dt.date.min, i["id"]) for i in invoices}
    rows = set()
    for p in sorted((p for p in payments if p["state"] == "posted"), key=lambda p: (p["payment_date"], p["created_at"], p["id"])):
        left = p["amount"]
        for i in sorted({i for i in p["invoice_ids"] if i in unpaid}, key=dates.get):
            part = min(left, unpaid[i])
            left, unpaid[i] = left - part, unpaid[i] - part
            rows.add((p["id"], i, part, left, unpaid[i]))
    return rows


def test_settlement_equals_a_plain_loop(spark):
    rng = random.Random(8)
    def day():
        return dt.date(2024, 1, rng.randint(1, 9))

    invoices = [dict(id=i, type="out_invoice" if i % 11 else "out_refund", state="open" if i % 7 else "draft", currency="JPY",
                     date_invoice=day() if i % 5 else None, amount_total=d(rng.randint(0, 300))) for i in range(1, 60)]
    invoices[0].update(amount_total=d(5000))
    payments = [dict(id=i, state="posted" if i % 9 else "draft", payment_type="inbound", currency="JPY", payment_date=day(),
                     created_at=dt.datetime(2024, 2, rng.randint(1, 3)), amount=d(rng.randint(0, 250)),
                     invoice_ids=[rng.randint(1, 62) for _ in range(rng.choice((1, 1, 1, 2, 3)))]) for i in range(1, 90)]
    payments += [dict(payments[0], id=i, payment_date=day(), amount=d(20), invoice_ids=[1]) for i in range(100, 400)]  # one invoice of very many payments
    payments.append(dict(payments[0], id=900, amount=d(900), invoice_ids=list(range(1, 60))))  # and one payment of very many invoices
    found = allocate(settlement_links(table(spark, "payment", payments), table(spark, "invoice", invoices))).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_loop(payments, invoices)


def test_nothing_to_settle(spark):
    assert allocate(settlement_links(table(spark, "payment", []), table(spark, "invoice", []))).collect() == []


def test_price_periods_do_not_depend_on_the_polls(spark):
    rng = random.Random(3)
    rows = [dict(backend_id=1, item_id=i % 3, fetched_at=utc(f"2024-01-{d_:02d} 00:00:00"), teika=f" {rng.choice((100, 100, 120))}.00", shire_price="80",
                 regist_date="2024-01-01 09:00:00", update_date=f"2024-01-{rng.randint(2, d_):02d} 09:00:00" if i % 4 else "0000-00-00 00:00:00")
            for i in range(40) for d_ in (rng.randint(3, 28),)]
    rows.append(dict(rows[0], teika="n/a"))
    first = sorted(item_price_history(table(spark, "shop_item_feed", rows)).collect())
    again = rows + rows[:15]
    rng.shuffle(again)
    assert sorted(item_price_history(table(spark, "shop_item_feed", again)).collect()) == first
    for a, b in zip(first, first[1:]):
        if a.item_id == b.item_id:
            assert a.valid_to == b.valid_from and (a.list_price, a.cost) != (b.list_price, b.cost)
        else:
            assert a.valid_to is None
