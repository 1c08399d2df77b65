"""Hand-computed cases for the operators. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from builders import d, table, ts, utc
from orderledger.functions.feedtime import feed_time_to_utc, local_day_bounds
from orderledger.operators.documents import coupon_lines, order_headers
from orderledger.operators.feed import changed_since, drop_up_to_date
from orderledger.operators.imports import order_transitions
from orderledger.operators.mapping import journal_routes, route_of
from orderledger.operators.moves import MoveRequest, related_moves, seed_moves
from orderledger.operators.moves import supplier_code_by_vendor, supplier_code_first
from orderledger.operators.payments import PaymentRequest
from orderledger.operators.positions import run_numbers, with_global_position
from orderledger.plans.payment_report import payment_report
from orderledger.operators.payments import invoice_order_link


def test_g1_running_balance_and_related_refund_payment(spark):
    invoice = table(spark, "invoice", [
        dict(id=1, company_id=1, partner_id=10, type="out_invoice", state="paid", number="INV1", origin="SO1",
             amount_total=d(100), currency="USD", exchange_rate=d(110), invoice_line=[]),
        dict(id=2, company_id=1, partner_id=10, type="out_refund", state="paid", number="RF1", origin="INV1",
             refund_invoice_id=1, amount_total=d(30), currency="USD", exchange_rate=d(110), invoice_line=[]),
    ])
    payment = table(spark, "payment", [
        dict(id=11, journal_id=1, state="posted", payment_type="inbound", payment_date=dt.date(2024, 1, 10),
             amount=d(60), currency="USD", exchange_rate=d(110), created_at=ts("2024-01-10 01:00:00"), invoice_ids=[1]),
        dict(id=12, journal_id=1, state="posted", payment_type="inbound", payment_date=dt.date(2024, 1, 20),
             amount=d(40), currency="USD", exchange_rate=d(112), created_at=ts("2024-01-20 01:00:00"), invoice_ids=[1]),
        dict(id=13, journal_id=1, state="posted", payment_type="outbound", payment_date=dt.date(2024, 3, 5),
             amount=d(30), currency="USD", exchange_rate=d(108), created_at=ts("2024-03-05 01:00:00"), invoice_ids=[2]),
        # A draft payment never counts.
        dict(id=14, journal_id=1, state="draft", payment_type="inbound", payment_date=dt.date(2024, 1, 25),
             amount=d(5), currency="USD", exchange_rate=d(110), created_at=ts("2024-01-25 01:00:00"), invoice_ids=[1]),
    ])
    journal = table(spark, "journal", [dict(id=1, name="Card", code="C", company_id=1)])
    partner = table(spark, "partner", [dict(id=10, name="Shop", is_supplier=False, is_customer=True)])
    sale_order = table(spark, "sale_order", [dict(id=5, name="SO1", partner_id=10, cancelled=False, order_line=[])])
    link = invoice_order_link(invoice, sale_order)

    def rows(request):
        df = payment_report(payment, invoice, journal, partner, sale_order, link, request)
        return {(r.invoice_number, r.payment_date): r for r in df.collect()}

    jan = rows(PaymentRequest(date_from="2024-01-01", date_to="2024-01-31"))
    assert set(jan) == {("INV1", "2024/01/10"), ("INV1", "2024/01/20"), ("RF1", "2024/03/05")}
    first, second, refund = jan[("INV1", "2024/01/10")], jan[("INV1", "2024/01/20")], jan[("RF1", "2024/03/05")]
    assert (first.payment_flag, first.residual, first.residual_base) == ("P", d(40), d(4400))
    assert (second.residual, second.residual_base) == (d(0), d(-80))
    assert (refund.payment_flag, refund.residual, refund.residual_base) == ("R", d(0), d(-60))
    assert first.order_number == "SO1" and refund.order_number == "SO1"
    later = rows(PaymentRequest(date_from="2024-01-15", date_to="2024-01-31"))
    assert (later[("INV1", "2024/01/20")].residual, later[("INV1", "2024/01/20")].residual_base) == (d(60), d(6520))


def _sequential_line_numbers(numbers):
    out, last, count = [], None, 0
    for n in numbers:
        count = count + 1 if n and n == last else 1
        last = n
        out.append(count)
    return out


def test_g3_line_numbers_cross_order_boundaries(spark):
    numbers = ["A", "A", "B", "A", "", "", "A", "A"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(numbers)], "k long, invoice_number string")
    got = run_numbers(with_global_position(df, [F.col("k")], "pos", keep_partition=True), "invoice_number", "pos")
    assert [r.line_no for r in got.orderBy("k").collect()] == [1, 2, 1, 1, 1, 1, 1, 2]


def test_g3_line_numbers_match_a_sequential_loop(spark):
    rng = random.Random(7)
    # Long runs of one number cross the sorted partitions' boundaries.
    numbers = [rng.choice(["A", "A", "A", "B", "C", "", None]) for _ in range(3000)]
    numbers[1000:1900] = ["A"] * 900
    keys = rng.sample(range(100000), len(numbers))
    df = spark.createDataFrame(list(zip(keys, numbers)), "k long, invoice_number string").repartition(7)
    # Keep the sort's partitions apart so runs really cross partition boundaries.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        positioned = with_global_position(df, [F.col("k")], "pos", keep_partition=True)
        assert positioned.select("_part").distinct().count() > 5
        got = run_numbers(positioned, "invoice_number", "pos")
        ordered = [n for _, n in sorted(zip(keys, numbers))]
        assert [r.line_no for r in got.orderBy("k").collect()] == _sequential_line_numbers(ordered)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(9)
    got = with_global_position(df, [F.col("k")], "pos").orderBy("k").collect()
    assert [r.pos for r in got] == list(range(1, 5001))


def test_g4_supplier_codes(spark):
    sellers = [
        dict(id=1, supplier_id=7, sequence=2, product_code="X", price=d(1)),
        dict(id=2, supplier_id=7, sequence=1, product_code="Y", price=d(1)),
        dict(id=3, supplier_id=3, sequence=1, product_code=None, price=d(1)),
        dict(id=4, supplier_id=3, sequence=9, product_code="Z", price=d(1)),
    ]
    # Two variants repeat their template's list.
    product = table(spark, "product", [
        dict(id=100, template_id=50, name="a", seller_ids=sellers, tax_percents=[]),
        dict(id=101, template_id=50, name="b", seller_ids=sellers, tax_percents=[]),
    ])
    by_vendor = {(r.template_id, r.supplier_id): r.product_code for r in supplier_code_by_vendor(product).collect()}
    assert by_vendor == {(50, 7): "Y", (50, 3): "Z"}
    assert [r.product_code for r in supplier_code_first(product).collect()] == ["Z"]


def test_g5_local_days_and_related_moves(spark):
    start, end = local_day_bounds("2024-01-01", "2024-01-01", "Asia/Tokyo")
    got = spark.range(1).select(start.alias("s"), end.alias("e")).collect()[0]
    assert (got.s, got.e) == (ts("2023-12-31 15:00:00"), ts("2024-01-01 15:00:00"))
    move = dict(company_id=1, product_id=1, quantity=d(1), move_lines=[], group_id=9, group_sale_id=4)
    stock_move = table(spark, "stock_move", [
        dict(move, id=1, picking_code="outgoing", state="done", scheduled_date=ts("2023-12-31 15:00:00"), sale_line_id=1),
        dict(move, id=2, picking_code="outgoing", state="done", scheduled_date=ts("2024-01-01 15:00:00"), sale_line_id=1,
             group_id=8),
        dict(move, id=3, picking_code="incoming", state="done", scheduled_date=ts("2024-02-10 00:00:00"), sale_line_id=1),
        dict(move, id=4, picking_code="incoming", state="assigned", scheduled_date=ts("2024-02-11 00:00:00"), sale_line_id=1),
    ])
    seed = seed_moves(stock_move, "sale", MoveRequest(date_from="2024-01-01", date_to="2024-01-01"))
    assert sorted(r.id for r in related_moves(stock_move, seed).collect()) == [1, 3]


def test_g6_feed_times_cutoff_and_up_to_date(spark):
    texts = ["2024-01-01 08:00:00.0", "0000-00-00 00:00:00", "", None, "2024-13-01 00:00:00", "yesterday"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.u for r in df.select(feed_time_to_utc("t").alias("u")).collect()]
    assert got == [ts("2023-12-31 23:00:00"), None, None, None, None, None]

    backend = table(spark, "shop_backend", [dict(id=1, name="s", sale_partner_id=1, coupon_product_id=1,
                                                 workflow_name="w", products_fetched_at=ts("2024-01-10 00:00:00"))])
    items = table(spark, "shop_item_feed", [
        dict(item_id=1, backend_id=1, fetched_at=utc("2024-01-10 00:00:00"), regist_date="2024-01-09 09:00:00"),
        dict(item_id=2, backend_id=1, fetched_at=utc("2024-01-10 00:00:00"), regist_date="2024-01-09 08:59:59.9"),
        dict(item_id=3, backend_id=1, fetched_at=utc("2024-01-10 00:00:00"), regist_date="2023-01-01 00:00:00",
             update_date="2024-01-09 09:00:00"),
    ])
    assert sorted(r.item_id for r in changed_since(items, backend).collect()) == [1, 3]

    product = table(spark, "product", [dict(id=7, template_id=70, name="p", feed_item_id=1, backend_id=1,
                                            synced_at=ts("2024-01-05 00:00:00"), tax_percents=[], seller_ids=[])])
    feed = table(spark, "shop_item_feed", [
        dict(item_id=1, backend_id=1, fetched_at=utc("2024-01-06 00:00:00"), regist_date="2024-01-01 09:00:00",
             update_date="2024-01-05 09:00:00"),
        dict(item_id=1, backend_id=1, fetched_at=utc("2024-01-06 00:00:01"), regist_date="2024-01-01 09:00:00",
             update_date="2024-01-05 08:59:59"),
        dict(item_id=1, backend_id=1, fetched_at=utc("2024-01-06 00:00:02"), regist_date=None,
             update_date="2024-01-01 00:00:00"),
    ])
    kept = sorted(r.update_date or "" for r in drop_up_to_date(feed, product).collect())
    assert kept == ["2024-01-01 00:00:00", "2024-01-05 09:00:00"]
    assert drop_up_to_date(feed, product, force=True).count() == 3


def test_g7_coupon_and_journal_routes(spark):
    product = table(spark, "product", [dict(id=1, template_id=101, name="Coupon", tax_percents=[d(8), d(2)],
                                            seller_ids=[])])
    backend = table(spark, "shop_backend", [dict(id=1, name="s", sale_partner_id=1, coupon_product_id=1,
                                                 workflow_name="w")])
    base = dict(backend_id=1, order_disp_no="D", send_date="2024-01-02 10:00:00", free_item1="x",
                fetched_at=utc("2024-01-03 00:00:00"))
    feed = table(spark, "shop_order_feed", [
        dict(base, order_no=1, coupon_waribiki="1100"),
        dict(base, order_no=2, coupon_waribiki="0"),
        dict(base, order_no=3, coupon_waribiki=None),
        dict(base, order_no=4, coupon_waribiki=" 220 "),
    ])
    inserted = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 4)], "backend_id long, order_no long")
    lines = {r.order_no: r.price_unit for r in coupon_lines(inserted, order_headers(feed), backend, product).collect()}
    assert lines == {1: d(-1000), 4: d(-200)}

    journal = table(spark, "journal", [
        dict(id=4, name="Card old", code="C2", company_id=1, feed_payment_type="credit_card"),
        dict(id=1, name="Card", code="C", company_id=1, feed_payment_type="credit_card"),
        dict(id=2, name="Slip", code="S", company_id=1, feed_payment_type="payment_slip"),
    ])
    methods = spark.createDataFrame([(61,), (7,), (None,)], "kessai_id int").withColumn("route", route_of())
    got = {r.kessai_id: r.journal_id for r in methods.join(journal_routes(journal), "route", "left").collect()}
    assert got == {61: 1, 7: 2, None: 2}


def test_g8_order_life_cycle(spark):
    base = dict(backend_id=1, order_no=42, order_disp_no="0042", send_date="2024-01-02 10:00:00", free_item1="0")
    polls = [
        dict(base, fetched_at=utc("2024-01-03 00:00:00")),
        dict(base, fetched_at=utc("2024-01-04 00:00:00"), update_date="2024-01-03 12:00:00"),
        dict(base, fetched_at=utc("2024-01-05 00:00:00"), cancel_date="2024-01-04 09:00:00"),
        dict(base, fetched_at=utc("2024-01-06 00:00:00"), cancel_date="2024-01-04 09:00:00"),
    ]
    empty_ledger = table(spark, "sale_order", [])
    live = table(spark, "sale_order", [dict(id=9, name="0042", partner_id=1, cancelled=False, backend_id=1,
                                            external_id="42", order_line=[])])
    dead = table(spark, "sale_order", [dict(id=9, name="0042", partner_id=1, cancelled=True, backend_id=1,
                                            external_id="42", order_line=[])])

    def transition(rows, ledger):
        return order_transitions(table(spark, "shop_order_feed", rows), ledger).collect()[0].transition

    assert transition(polls[:1], empty_ledger) == "insert"
    assert transition(polls[:2], live) == "already_imported"
    assert transition(polls[:3], live) == "cancel"
    assert transition(polls, dead) == "already_cancelled"
    assert order_transitions(table(spark, "shop_order_feed", polls), live).collect()[0].cancel_date == ts(
        "2024-01-04 00:00:00")


def test_skew_split_join_equals_plain_join(spark):
    from orderledger.operators.skew import heavy_keys, skew_split_join

    # One key holds most rows, some keys have no dimension row, some rows have a NULL key.
    uneven = [(i, 1 if i % 3 else (i % 7 or None)) for i in range(600)]
    tied = [(i, i % 50 if i % 9 else None) for i in range(4500)]
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(60) if k % 4], "k long, name string")
    for rows, n_heavy in ((uneven, 7 - 1), (tied, 50)):
        large = spark.createDataFrame(rows, "row long, k long")
        assert heavy_keys(large, "k", 10).count() == n_heavy
        for how in ("inner", "left"):
            split = skew_split_join(large, dim, "k", how, min_rows=10)
            assert sorted(map(str, split.collect())) == sorted(map(str, large.join(dim, "k", how).collect()))


def test_feed_pages_read_and_reconcile(spark, tmp_path):
    import json

    from orderledger.operators.feed import feed_details
    from orderledger.sources.feeds import read_feed_pages

    # A made-up landed page: quoted numbers, a padded id, a detail fetch for one of two listed orders.
    page = [{"ORDER_NO": "7", "ORDER_DISP_NO": "0007", "KESSAI_ID": "61", "SEND_DATE": "2024-01-02 10:00:00",
             "FREE_ITEM1": "0", "COUPON_WARIBIKI": " 1100 ", "backend_id": " 1", "fetched_at": "2024-01-03T00:00:00Z",
             "order_details": [{"ORDER_D_NO": "701", "ITEM_ID": "5", "QUANTITY": "2", "TEIKA": "1980",
                                "SHIRE_PRICE": "1200.00"}]}]
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "page-0001.json").write_text(json.dumps(page))
    orders = read_feed_pages(spark, str(tmp_path / "orders"), "order")
    row = orders.collect()[0]
    assert (row.order_no, row.backend_id, row.kessai_id, row.order_details[0].item_id) == (7, 1, 61, 5)
    assert row.fetched_at == dt.datetime(2024, 1, 3, 0, 0)
    listed = spark.createDataFrame([(1, 7, utc("2024-01-03 00:00:00")), (1, 8, utc("2024-01-03 00:00:00"))],
                                   "backend_id long, order_no long, fetched_at timestamp")
    found, rejects = feed_details(listed, orders, "order_no", "order")
    assert [r.order_no for r in found.collect()] == [7]
    assert [(r.external_id, r.reason) for r in rejects.collect()] == [("8", "no_detail")]


def test_new_products_get_buy_routes_only_when_both_exist(spark):
    from orderledger.plans.shop_sync import new_product_routes

    both = spark.createDataFrame([(9, "Make To Order"), (4, "Buy"), (6, "Buy")], "id long, name string")
    assert [r.route_ids for r in new_product_routes(both).collect()] == [[4, 9]]
    one = spark.createDataFrame([(4, "Buy")], "id long, name string")
    assert new_product_routes(one).count() == 0


def test_segmented_running_sums_match_a_loop_with_a_hot_segment(spark):
    from orderledger.operators.positions import segmented_running_sums

    rng = random.Random(11)
    # Segment 5 holds half of the rows; the others are small.
    rows = [(5 if rng.random() < 0.5 else rng.randint(1, 40), rng.randint(0, 10**6), i, Decimal(rng.randint(-999, 999)) / 10)
            for i in range(4000)]
    df = spark.createDataFrame(rows, "seg long, t long, id long, v decimal(20,4)").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = segmented_running_sums(df, "seg", [F.col("seg"), F.col("t"), F.col("id")], {"run": F.col("v")},
                                     "decimal(36,4)")
        got = {r.id: r.run for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    expected, totals = {}, {}
    for seg, t, i, v in sorted(rows):
        totals[seg] = totals.get(seg, Decimal(0)) + v
        expected[i] = totals[seg]
    assert got == expected


def test_supplier_and_item_pages(spark, tmp_path):
    import json

    from orderledger.sources.feeds import read_feed_pages

    # Made-up landed pages: quoted ids, a padded id, a blank price left as text for the sync to judge.
    (tmp_path / "suppliers").mkdir()
    (tmp_path / "suppliers" / "p1.json").write_text(json.dumps([
        {"TORIHIKISAKI_ID": "7", "TORIHIKISAKI_CD": " S7", "TORIHIKISAKI_NAME": "Roaster", "backend_id": "1",
         "fetched_at": "2024-01-03T00:00:00Z"}]))
    (tmp_path / "items").mkdir()
    (tmp_path / "items" / "p1.json").write_text(json.dumps([
        {"ITEM_ID": " 5", "ITEM_CD": "C5", "ITEM_NAME": "Coffee", "TEIKA": "1980", "SHIRE_PRICE": " ",
         "TORIHIKISAKI_ID": "7", "REGIST_DATE": "2024-01-01 09:00:00", "UPDATE_DATE": "0000-00-00 00:00:00",
         "backend_id": "1", "fetched_at": "2024-01-03T00:00:00Z"}]))
    supplier = read_feed_pages(spark, str(tmp_path / "suppliers"), "supplier").collect()[0]
    assert (supplier.torihikisaki_id, supplier.torihikisaki_cd, supplier.backend_id) == (7, " S7", 1)
    item = read_feed_pages(spark, str(tmp_path / "items"), "item").collect()[0]
    assert (item.item_id, item.torihikisaki_id, item.shire_price, item.update_date) == (5, 7, " ", "0000-00-00 00:00:00")
