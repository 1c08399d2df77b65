"""Report request filters behave as documented. Rows in the first test are made up for it."""

from __future__ import annotations

import datetime as dt

from builders import d, table, ts
from orderledger.operators.payments import PaymentRequest, invoice_order_link
from orderledger.plans.payment_report import payment_report


def test_journal_filter_runs_after_refund_expansion(spark):
    invoice = table(spark, "invoice", [
        dict(id=1, company_id=1, partner_id=10, type="out_invoice", state="paid", number="INV1", origin="SO1",
             amount_total=d(100), currency="JPY", invoice_line=[]),
        dict(id=2, company_id=1, partner_id=10, type="out_refund", state="paid", number="RF1", origin="INV1",
             refund_invoice_id=1, amount_total=d(30), currency="JPY", invoice_line=[]),
    ])
    payment = table(spark, "payment", [
        dict(id=11, journal_id=1, state="posted", payment_type="inbound", payment_date=dt.date(2024, 1, 10),
             amount=d(100), currency="JPY", created_at=ts("2024-01-10 01:00:00"), invoice_ids=[1]),
        dict(id=13, journal_id=2, state="posted", payment_type="outbound", payment_date=dt.date(2024, 3, 5),
             amount=d(30), currency="JPY", created_at=ts("2024-03-05 01:00:00"), invoice_ids=[2]),
    ])
    journal = table(spark, "journal", [dict(id=1, name="Card", code="C", company_id=1),
                                       dict(id=2, name="Bank", code="B", company_id=1)])
    partner = table(spark, "partner", [dict(id=10, name="Shop", is_supplier=False, is_customer=True)])
    sale_order = table(spark, "sale_order", [dict(id=5, name="SO1", partner_id=10, cancelled=False, order_line=[])])
    link = invoice_order_link(invoice, sale_order)
    rows = payment_report(payment, invoice, journal, partner, sale_order, link,
                          PaymentRequest(journal_ids=(2,))).collect()
    # The card payment is filtered out, yet its refund's bank payment stays: the filter follows the expansion.
    assert [(r.payment_id, r.payment_method, r.residual) for r in rows] == [(13, "Bank", d(0))]


def test_outbound_report_brings_in_payments_of_reversed_invoices(spark):
    invoice = table(spark, "invoice", [
        dict(id=1, company_id=1, partner_id=10, type="out_invoice", state="paid", number="INV1", origin="SO1",
             amount_total=d(100), currency="JPY", invoice_line=[]),
        dict(id=2, company_id=1, partner_id=10, type="out_refund", state="paid", number="RF1", origin="INV1",
             refund_invoice_id=1, amount_total=d(30), currency="JPY", invoice_line=[]),
    ])
    payment = table(spark, "payment", [
        dict(id=11, journal_id=1, state="posted", payment_type="inbound", payment_date=dt.date(2024, 1, 10),
             amount=d(60), currency="JPY", created_at=ts("2024-01-10 01:00:00"), invoice_ids=[1]),
        dict(id=12, journal_id=1, state="posted", payment_type="inbound", payment_date=dt.date(2024, 1, 20),
             amount=d(40), currency="JPY", created_at=ts("2024-01-20 01:00:00"), invoice_ids=[1]),
        dict(id=13, journal_id=1, state="posted", payment_type="outbound", payment_date=dt.date(2024, 3, 5),
             amount=d(30), currency="JPY", created_at=ts("2024-03-05 01:00:00"), invoice_ids=[2]),
    ])
    journal = table(spark, "journal", [dict(id=1, name="Card", code="C", company_id=1)])
    partner = table(spark, "partner", [dict(id=10, name="Shop", is_supplier=False, is_customer=True)])
    sale_order = table(spark, "sale_order", [dict(id=5, name="SO1", partner_id=10, cancelled=False, order_line=[])])
    link = invoice_order_link(invoice, sale_order)
    rows = payment_report(payment, invoice, journal, partner, sale_order, link,
                          PaymentRequest(kind="outbound")).collect()
    got = sorted((r.payment_id, r.payment_flag, r.residual) for r in rows)
    assert got == [(11, "P", d(40)), (12, "P", d(0)), (13, "R", d(0))]


def test_payment_scope_and_refund_origin(spark):
    """Made-up rows: a refund whose number and id lead to different invoices, and a payment that also pays a vendor bill."""
    def document(no, kind, origin, partner_id=1, **more):
        return dict(id=no, company_id=1, partner_id=partner_id, type=kind, state="open", number=f"N{no}", origin=origin, amount_total=d(10), currency="JPY",
                    invoice_line=[], **more)

    invoice = table(spark, "invoice", [
        document(1, "out_invoice", "by id"), document(2, "out_invoice", "by number"), document(3, "out_refund", "N2", refund_invoice_id=1),
        document(4, "in_invoice", "bill"), document(5, "in_refund", "N4", refund_invoice_id=4), document(6, "out_invoice", "other", partner_id=99),
        document(7, "out_refund", "N6", refund_invoice_id=6)])
    payment = table(spark, "payment", [
        dict(id=i, journal_id=1, partner_id=1, state="posted", payment_type=kind, payment_date=dt.date(2024, 1, i), amount=d(5), currency="JPY",
             created_at=dt.datetime(2024, 1, i), invoice_ids=paid)
        for i, kind, paid in ((1, "inbound", [1, 4, 6]), (2, "outbound", [3]), (3, "outbound", [5]), (4, "outbound", [7]))])
    journal = table(spark, "journal", [dict(id=1, name="Card", company_id=1)])
    partner = table(spark, "partner", [dict(id=1, name="Store")])
    orders = table(spark, "sale_order", [])
    report = payment_report(payment, invoice, journal, partner, orders, invoice_order_link(invoice, orders))
    # The refund of the bill (5) and of an invoice without partner (7) bring in no payment.
    assert {(r.payment_id, r.invoice_id): r.order_number for r in report.collect()} == {(1, 1): "by id", (1, 4): "", (2, 3): "by id"}
