"""Payment report: each posted customer payment against each invoice it pays.

One lazy plan: seed payments, payments related through refunds, the union of
both, enrichment, the per-invoice running balance, and the report's sort.
The invoice-to-order link is computed once, stored, and joined by invoice id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.functions.labels import direction_flag, report_date, status_label, text_or_blank
from orderledger.functions.money import payment_to_base
from orderledger.operators.ledger import payment_invoices
from orderledger.operators.payments import (
    PaymentRequest, invoice_order_link, related_payments, running_residual, seed_payments, with_running_residual,
)
from orderledger.operators.positions import with_global_position
from orderledger.operators.skew import skew_split_join
from orderledger.plans.ledger_checks import filter_summary
from orderledger.sources.export import export_report, read_export, replace_export
from orderledger.sources.storage import materialize
from orderledger.sources.tables import Tables

# Report columns in layout order, after the two key columns.
LAYOUT = (
    "order_number", "shop_code", "shop_name", "payment_method", "journal_company_name",
    "payment_flag", "invoice_number", "invoice_date", "invoice_amount", "invoice_amount_base",
    "payment_date", "payment_amount", "payment_amount_base", "payment_exchange_rate", "mid",
    "residual", "residual_base", "status",
)

# Header captions of the payment report, in layout order, per language.
HEADERS = {
    "en": (
        "Order Number", "Store Code", "Store Name", "Payment Method", "Journal Company", "Flag",
        "Invoice Number", "Invoice Date", "Invoice Amount", "Invoice Amount (JPY)", "Payment/Refund Date",
        "Payment/Refund Amount", "Payment/Refund Amount (JPY)", "Payment/Refund Exchange Rate", "MID",
        "Residual", "Residual (JPY)", "Status",
    ),
    "ja": (
        "注文番号", "ストアコード", "ストア名", "決済手段", "決済会社", "フラグ",
        "請求書番号", "請求日", "請求金額(現地)", "請求金額(JPY)", "入返金日",
        "入返金金額(現地)", "入返金金額(JPY)", "入返金時為替レート", "MID",
        "残高(現地)", "残高(JPY)", "ステータス",
    ),
}

SORT_KEYS = ("_order_name", "_invoice_number", "_shop_name", "payment_date_value", "created_at",
             "payment_id", "invoice_id")


def payment_report_rows(
    payment: DataFrame, invoice: DataFrame, journal: DataFrame, partner: DataFrame,
    sale_order: DataFrame, link: DataFrame, request: PaymentRequest = PaymentRequest(), lang: str = "en",
) -> DataFrame:
    """Report rows with their sort keys (``SORT_KEYS``), unsorted."""
    seed = seed_payments(payment, invoice, journal, partner, request, link)
    related = related_payments(seed, payment, invoice, request.kind)
    scope = seed.select("payment_id").unionByName(related).distinct()

    pay = payment.join(scope.withColumnRenamed("payment_id", "id"), "id", "left_semi")
    if request.journal_ids:
        pay = pay.where(F.col("journal_id").isin(*request.journal_ids))
    jr = journal.select(
        F.col("id").alias("journal_id"), F.col("name").alias("journal_name"), "company_name"
    )
    # Journals are a small dimension; the optimizer's size check broadcasts them.
    pairs = payment_invoices(
        pay, "journal_id", "payment_type", "payment_date", "created_at",
        F.col("amount").alias("payment_amount"),
        payment_to_base("amount", "currency", "exchange_rate").alias("payment_amount_base"),
        F.col("exchange_rate").alias("payment_exchange_rate"),
    ).join(jr, "journal_id")

    # Enrich only the invoices the report shows (partner, order link, order name),
    # so the payment rows are exchanged once, on invoice id, to meet them.
    inv = invoice.select(
        F.col("id").alias("invoice_id"), F.col("partner_id").alias("invoice_partner_id"), "type",
        F.col("state").alias("invoice_state"), F.col("number").alias("invoice_number_raw"),
        "date_invoice", "amount_total", "mid", "origin", "refund_invoice_id",
        payment_to_base("amount_total", "currency", "exchange_rate").alias("invoice_amount_base"),
    ).join(pairs.select("invoice_id").distinct(), "invoice_id", "left_semi")
    reversed_origin = invoice.select(F.col("id").alias("refund_invoice_id"), F.col("origin").alias("reversed_origin")).join(
        inv.where("type = 'out_refund'").select("refund_invoice_id"), "refund_invoice_id", "left_semi")
    pt = partner.select(
        F.col("id").alias("invoice_partner_id"), F.col("ref").alias("partner_ref"),
        F.col("name").alias("partner_name"),
    )
    orders = sale_order.select(F.col("id").alias("sale_order_id"), F.col("name").alias("sale_order_name"))
    invoices = (
        skew_split_join(inv, pt, "invoice_partner_id",
                        key_source=invoice.select(F.col("partner_id").alias("invoice_partner_id")))
        .join(link.select("invoice_id", "sale_order_id"), "invoice_id", "left")
        .join(orders, "sale_order_id", "left")
        .join(reversed_origin, "refund_invoice_id", "left")
    )
    # An invoice without a known order shows its origin, a refund that of the very invoice it reverses.
    origin = F.when(F.col("type") == "out_invoice", F.col("origin")).when(F.col("type") == "out_refund", F.col("reversed_origin"))
    rows = with_running_residual(pairs.join(invoices, "invoice_id"))
    return rows.select(
        "payment_id", "invoice_id",
        F.coalesce("sale_order_name", origin, F.lit("")).alias("order_number"),
        text_or_blank("partner_ref").alias("shop_code"),
        text_or_blank("partner_name").alias("shop_name"),
        text_or_blank("journal_name").alias("payment_method"),
        text_or_blank("company_name").alias("journal_company_name"),
        direction_flag("payment_type", "inbound").alias("payment_flag"),
        text_or_blank("invoice_number_raw").alias("invoice_number"),
        text_or_blank(report_date("date_invoice")).alias("invoice_date"),
        F.col("amount_total").alias("invoice_amount"),
        F.col("invoice_amount_base"),
        text_or_blank(report_date("payment_date")).alias("payment_date"),
        "payment_amount", "payment_amount_base", "payment_exchange_rate",
        text_or_blank("mid").alias("mid"),
        "residual", "residual_base",
        text_or_blank(status_label("invoice_state", lang)).alias("status"),
        F.col("sale_order_name").alias("_order_name"),
        F.col("invoice_number_raw").alias("_invoice_number"),
        F.col("partner_name").alias("_shop_name"),
        F.col("payment_date").alias("payment_date_value"),
        "created_at",
    )


def sort_columns() -> list[F.Column]:
    """The report's order: order name, invoice number, partner, payment date, creation time."""
    return [F.col(c).asc_nulls_last() for c in SORT_KEYS]


def payment_report(
    payment: DataFrame, invoice: DataFrame, journal: DataFrame, partner: DataFrame,
    sale_order: DataFrame, link: DataFrame, request: PaymentRequest = PaymentRequest(), lang: str = "en",
) -> DataFrame:
    """The payment report, sorted: ``payment_id, invoice_id`` and the ``LAYOUT`` columns."""
    rows = payment_report_rows(payment, invoice, journal, partner, sale_order, link, request, lang)
    return rows.orderBy(*sort_columns()).select("payment_id", "invoice_id", *LAYOUT)


def stored_invoice_order_link(t: Tables) -> DataFrame:
    """The invoice-to-order link, written once to the shared folder and reused."""
    return materialize(invoice_order_link(t.invoice, t.sale_order), "invoice_order_link")


def run_payment_report(spark: SparkSession, root: str) -> DataFrame:
    """Inbound payments of company 1 with no other filter."""
    t = Tables(spark, root)
    return payment_report(
        t.payment, t.invoice, t.journal, t.partner, t.sale_order, stored_invoice_order_link(t)
    )


def run_refund_payment_report(spark: SparkSession, root: str) -> DataFrame:
    """Outbound (refund) payments of company 1 with no other filter.

    The refund view of the same report: seed payments are outbound, and the
    payments of the invoices those refunds reverse are brought in.
    """
    t = Tables(spark, root)
    return payment_report(
        t.payment, t.invoice, t.journal, t.partner, t.sale_order, stored_invoice_order_link(t),
        PaymentRequest(kind="outbound"),
    )


def run_invoice_order_link(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stored_invoice_order_link(t)


def run_related_payments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    seed = seed_payments(t.payment, t.invoice, t.journal, t.partner, PaymentRequest())
    return related_payments(seed, t.payment, t.invoice, "inbound")


def run_running_residual(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return running_residual(t.payment, t.invoice)


def payment_export(
    payment: DataFrame, invoice: DataFrame, journal: DataFrame, partner: DataFrame,
    sale_order: DataFrame, link: DataFrame, folder: str, request: PaymentRequest = PaymentRequest(),
    lang: str = "en",
) -> DataFrame:
    """Export the payment report to ``folder`` and return the rows read back from it.

    ``row_no`` is the row's 1-based position in the report order. The
    caption sidecar describes the request's filters.
    """
    rows = payment_report_rows(payment, invoice, journal, partner, sale_order, link, request, lang)
    numbered = with_global_position(rows, sort_columns(), "row_no")
    spark = payment.sparkSession

    def chosen(ids: tuple[int, ...]) -> DataFrame:
        return spark.createDataFrame([(i,) for i in ids], "id bigint")

    captions = filter_summary(
        partner, journal, sale_order, chosen(request.partner_ids), chosen(request.journal_ids),
        chosen(request.order_ids), request.date_from, request.date_to,
    )
    export_report(numbered, LAYOUT, folder, captions, headers=HEADERS[lang])
    schema = numbered.select("row_no", *LAYOUT).schema
    return read_export(spark, folder, schema)


def run_export_report(spark: SparkSession, root: str) -> DataFrame:
    """Export the default payment report in place of its earlier export, and read it back."""
    t, rows = Tables(spark, root), []
    replace_export(spark, "payment_report", (root, PaymentRequest()), lambda folder: rows.append(payment_export(
        t.payment, t.invoice, t.journal, t.partner, t.sale_order, stored_invoice_order_link(t), folder)))
    return rows[0]
