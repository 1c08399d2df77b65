"""Lots, settlement groups and order corrections against plain loops. All rows are made up for the test."""

from __future__ import annotations

import random
from decimal import Decimal

from builders import d, table, ts, utc
from orderledger.operators.groups import linked_groups
from orderledger.operators.lots import match_lots
from orderledger.plans.finance import settlement_groups, trace_stock_lots
from orderledger.plans.order_edits import order_edit_corrections


def first_in_first_out(moves):
    """Unit by unit from the oldest receipt that has goods left."""
    shares = {}
    for key in {m[1:3] for m in moves}:
        lanes = {way: [[m[0], m[5]] for m in sorted(moves, key=lambda m: (m[4], m[0])) if m[1:3] == key and m[3] == way and m[5] > 0] for way in (True, False)}
        receipts = lanes[True]
        for out, wanted in lanes[False]:
            while wanted and receipts:
                part = min(wanted, receipts[0][1])
                shares[out, receipts[0][0]] = part
                wanted -= part
                receipts[0][1] -= part
                if not receipts[0][1]:
                    receipts.pop(0)
    return shares


def test_lots_equal_a_plain_loop(spark):
    rng = random.Random(6)
    moves = [(i, 1, 1 if i % 3 else rng.randint(2, 6), rng.random() < 0.5, ts(f"2024-01-{rng.randint(1, 28):02d}"),
              Decimal(rng.choice((0, 1, 1, 2, 5, 40))) / rng.choice((1, 1, 4))) for i in range(1500)]
    df = spark.createDataFrame(moves, "move_id long, company_id long, product_id long, incoming boolean, scheduled_date timestamp_ntz, quantity decimal(38,4)")
    rows = match_lots(df).collect()
    found = {(r.out_move_id, r.in_move_id): r.quantity for r in rows}
    assert len(found) == len(rows) > 700 and found == first_in_first_out(moves)
    assert match_lots(df.limit(0)).collect() == []


def test_cost_of_bought_and_returned_goods(spark):
    def move(i, code, quantity, **cols):
        return dict(id=i, company_id=1, product_id=5, picking_code=code, scheduled_date=ts(f"2024-01-{i:02d}"), state="done", sale_line_id=1,
                    quantity=d(quantity), move_lines=[(i, d(quantity), "done")], **cols)

    moves = table(spark, "stock_move", [
        move(1, "incoming", 3, purchase_line_id=70), move(2, "incoming", "1.5"), move(3, "incoming", 1, purchase_line_id=71), move(4, "outgoing", 9)])
    orders = table(spark, "purchase_order", [dict(id=7, order_line=[(70, 5, "x", d(3), d("2.25"), None), (71, 5, "x", d(1), None, None)])])
    products = table(spark, "product", [dict(id=5, cost=d(2))])
    assert {r.in_move_id: (r.quantity, r.cost) for r in trace_stock_lots(moves, orders, products).collect()} == {
        1: (d(3), d("6.75")), 2: (d("1.5"), d(3)), 3: (d(1), d(2))}
    assert {r.cost for r in trace_stock_lots(moves, orders, products.limit(0)).collect()} == {d("6.75"), None}


def test_groups_of_chains_and_stars(spark):
    rng = random.Random(2)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((i, 200) for i in range(201, 400)), (7, 7), (9, 8), (8, 9)]
    got = {r.id: r.group_id for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 160)} | {i: 200 for i in range(201, 400)} | {9: 8}


def test_groups_balance_in_every_currency(spark):
    def bill(i, amount, kind="out_invoice", currency="JPY", **cols):
        return dict(id=i, type=kind, state="open", currency=currency, amount_total=d(amount), **cols)

    def pay(i, amount, ids, kind="inbound", currency="JPY", state="posted"):
        return dict(id=i, state=state, payment_type=kind, amount=d(amount), currency=currency, invoice_ids=ids)

    invoices = table(spark, "invoice", [
        bill(1, 100), bill(2, 50), bill(3, 30, "out_refund", refund_invoice_id=2), bill(4, 10), bill(5, 10, "in_invoice"), bill(6, 0), bill(7, 20, currency="USD")])
    payments = table(spark, "payment", [pay(1, 130, [2, 1, 1, 5]), pay(2, 10, [3], "outbound"), pay(3, 10, [4], state="draft"), pay(4, 5, [5]), pay(5, 20, [7, 99])])
    assert {tuple(r) for r in settlement_groups(invoices, payments).collect()} == {
        (1, "JPY", 2, 1, 2, d(0), True), (4, "JPY", 1, 0, 0, d(10), False), (6, "JPY", 1, 0, 0, d(0), True), (7, "USD", 1, 0, 0, d(20), False),
        (7, "JPY", 0, 0, 1, d(-20), False)}  # paid in another currency


def test_corrections_bring_the_ledger_to_the_shops_figures(spark):
    def poll(order, day, *details):
        return dict(order_no=order, backend_id=1, fetched_at=utc(f"2024-01-{day:02d}"), order_disp_no=str(order), send_date="2024-01-01 00:00:00",
                    free_item1="x", order_details=[(i, item, "x", q, p, "1") for i, (item, q, p) in enumerate(details)])

    def order(i, *lines):
        return dict(id=i, backend_id=1, external_id=str(i), cancelled=False, order_line=[(i * 10 + n, p, 1, "x", d(q), d(a), d(1)) for n, (p, q, a) in enumerate(lines)])

    feed = table(spark, "shop_order_feed", [
        poll(1, 1, (11, "2", "100")), poll(1, 2, (11, "1", "100"), (12, "3", " 5.50"), (11, "2", "90")),  # edited, one item on two lines
        poll(2, 1, (11, "2", "100")), poll(2, 2, (11, "9", "100")), poll(2, 3, (11, "2", "100")),  # edited back
        poll(3, 2, (11, "5", "100"), (99, "1", "1")),  # an unknown item
        poll(4, 2, (11, "5", "100"))])  # not imported yet
    ledger = table(spark, "sale_order", [order(1, (1, 2, 100), (3, 1, 40), (8, 1, -5)), order(2, (1, 2, 100), (None, 1, 7)), order(3, (1, 1, 1))])
    products = table(spark, "product", [dict(id=1, backend_id=1, feed_item_id=11), dict(id=2, backend_id=1, feed_item_id=12)])
    shops = table(spark, "shop_backend", [dict(id=1, coupon_product_id=8)])
    assert {tuple(r) for r in order_edit_corrections(feed, ledger, products, shops).collect()} == {
        (1, 1, 1, 1, d(1), d(80)), (1, 1, 1, 2, d(3), d("16.5")), (1, 1, 1, 3, d(-1), d(-40))}
