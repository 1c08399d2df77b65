"""Reading an exported report back gives exactly the report's rows, in report order."""

from __future__ import annotations

from decimal import Decimal

from compare import rows_of_spark
from orderledger.plans.payment_report import LAYOUT, payment_export, payment_report, stored_invoice_order_link
from orderledger.sources.storage import new_folder
from orderledger.sources.tables import Tables


def test_export_reads_back_the_report(spark, sf001):
    t = Tables(spark, sf001)
    link = stored_invoice_order_link(t)
    report = payment_report(t.payment, t.invoice, t.journal, t.partner, t.sale_order, link)
    folder = new_folder(spark, "export-test")
    exported = payment_export(t.payment, t.invoice, t.journal, t.partner, t.sale_order, link, folder)
    assert exported.columns == ["row_no", *LAYOUT]
    cols = list(LAYOUT)
    expected = rows_of_spark(report.fillna(0, subset=["payment_exchange_rate"]), cols)
    assert rows_of_spark(exported, cols) == expected
    # Both follow the report order, which ends in unique ids, so the sequences must be equal;
    # a missing rate is written as 0.
    zero = Decimal(0)
    ordered = [tuple(zero if (r[c] is None and c == "payment_exchange_rate") else r[c] for c in cols)
               for r in report.collect()]
    in_file_order = exported.orderBy("row_no").collect()
    assert [r.row_no for r in in_file_order] == list(range(1, len(ordered) + 1))
    assert [tuple(r[c] for c in cols) for r in in_file_order] == ordered
    captions = spark.read.option("header", True).csv(f"{folder}/captions").collect()
    assert [r.caption for r in captions] == ["Date", "Partner", "Payment method", "Order"]
