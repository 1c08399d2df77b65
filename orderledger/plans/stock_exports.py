"""Exports of the delivery and receipt reports, with headers and the request's filter captions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.functions.labels import report_date
from orderledger.operators.moves import MoveRequest
from orderledger.plans.stock_reports import DELIVERY_LAYOUT, FULL_SPAN, RECEIPT_LAYOUT, delivery_report, receipt_report
from orderledger.sources.export import export_report, read_export, replace_export
from orderledger.sources.tables import Tables

LAYOUTS = {"delivery": DELIVERY_LAYOUT, "receipt": RECEIPT_LAYOUT}

# Header captions, in layout order.
HEADERS = {
    ("delivery", "en"): (
        "Order Number", "Store Code", "Store Name", "Payment Method", "Flag", "Delivery/Return Date", "Product Code", "Product Name",
        "Supplier Product Code", "Line No", "Delivery/Return Qty", "Delivery/Return Amount", "Tax Amount", "Delivery/Return Amount (JPY)",
        "Tax Amount (JPY)", "Exchange Rate", "Invoice Number", "Unified number", "Status",
    ),
    ("delivery", "ja"): (
        "注文番号", "ストアコード", "ストア名", "決済手段", "フラグ", "出荷返品日", "商品コード", "商品名", "仕入先商品コード", "明細No", "出荷返品個数",
        "出荷返品金額(現地)", "消費税(現地)", "出荷返品金額(JPY)", "消費税(JPY)", "為替レート", "請求書番号", "統一発票番号", "ステータス",
    ),
    ("receipt", "en"): (
        "Order Number", "Purchase Date", "Store Code", "Store Name", "Supplier Code", "Supplier Name", "Flag", "Product Code",
        "Supplier Product Code", "Product Name", "Purchase/Return Qty", "Unit Price", "Amount", "Tax Amount", "Amount (JPY)", "Tax Amount (JPY)",
        "Exchange Rate", "Invoice Number", "Status",
    ),
    ("receipt", "ja"): (
        "注文番号", "仕入日", "ストアコード", "ストア名", "仕入先コード", "仕入先名", "フラグ", "商品コード", "仕入先商品コード", "商品名", "仕入返品個数",
        "仕入返品単価(現地)", "仕入返品金額(現地)", "消費税(現地)", "仕入返品金額(JPY)", "消費税(JPY)", "為替レート", "請求書番号", "ステータス",
    ),
}

# Captions of the filters, in the order they are shown.
FILTERS = {
    ("delivery", "en"): {"dates": "Delivery Date", "stores": "Store Code", "status": "Status"},
    ("delivery", "ja"): {"dates": "出荷日", "stores": "ストアコード", "status": "ステータス"},
    ("receipt", "en"): {"dates": "Purchase Date", "stores": "Store Code", "suppliers": "Supplier Code", "products": "Product Code", "status": "Status"},
    ("receipt", "ja"): {"dates": "仕入日", "stores": "ストアコード", "suppliers": "仕入先コード", "products": "商品コード", "status": "ステータス"},
}

SHARED_COLUMNS = (
    "row_no", "order_number", "shop_code", "shop_name", "invoice_flag", "product_code", "product_name", "supplier_product_code", "quantity",
    "amount", "tax_amount", "amount_base", "tax_amount_base", "exchange_rate", "invoice_number", "status",
)


def filter_captions(report: str, request: MoveRequest, partner: DataFrame, product: DataFrame, lang: str = "en") -> DataFrame:
    """``pos, caption, value`` of the filters of a stock report request; unknown ids are left out.

    Partners show their code, else their name; products their code in brackets before the name.
    """
    spark = partner.sparkSession

    def names(rows: DataFrame, ids: tuple[int, ...], label: Column) -> DataFrame:
        return rows.where(F.col("id").isin(*ids)).select("id", label.alias("label")).agg(
            F.expr("listagg(label, ', ') WITHIN GROUP (ORDER BY id)").alias("value"))

    def text(value: Column) -> DataFrame:
        return spark.range(1).select(value.alias("value"))

    known_as = F.coalesce(F.nullif("ref", F.lit("")), "name")
    titled = F.concat(F.coalesce(F.concat(F.lit("["), F.nullif("default_code", F.lit("")), F.lit("] ")), F.lit("")), "name")
    # A delivery goes to the store; a receipt comes from the supplier, for the store of the order behind it.
    stores = request.partner_ids if report == "delivery" else request.customer_ids
    days = [report_date(F.lit(d).cast("date")) if d else F.lit("") for d in (request.date_from, request.date_to)]
    values = {
        "dates": text(F.concat_ws(" ~ ", *days)), "stores": names(partner, stores, known_as), "suppliers": names(partner, request.partner_ids, known_as),
        "products": names(product, request.product_ids, titled), "status": text(F.lit(request.state or "")),
    }
    rows = [values[k].select(F.lit(i).alias("pos"), F.lit(caption).alias("caption"), F.coalesce("value", F.lit("")).alias("value"))
            for i, (k, caption) in enumerate(FILTERS[report, lang].items(), 1)]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def export_stock_report(t: Tables, report: str, request: MoveRequest, lang: str = "en", base: str | None = None) -> DataFrame:
    """Export ``delivery`` or ``receipt`` in place of the request's earlier export; returns the rows read back, with ``row_no``."""
    if report == "delivery":
        rows = delivery_report(t.stock_move, t.sale_order, t.journal, t.product, t.partner, t.invoice, request, lang, base)
    else:
        rows = receipt_report(t.stock_move, t.purchase_order, t.invoice, t.product, t.partner, t.sale_order, request, lang, base)
    captions = filter_captions(report, request, t.partner, t.product, lang)
    folder = replace_export(t.spark, f"{report}_report", (t.root, request, lang), lambda path: export_report(
        rows, LAYOUTS[report], path, captions, headers=HEADERS[report, lang]), base)
    return read_export(t.spark, folder, rows.select("row_no", *LAYOUTS[report]).schema)


def run_export_stock_reports(spark: SparkSession, root: str) -> DataFrame:
    """Both stock reports of company 1 over the whole data span, exported and read back."""
    t = Tables(spark, root)
    deliveries, receipts = (
        export_stock_report(t, report, FULL_SPAN).select(F.lit(report).alias("report"), *SHARED_COLUMNS) for report in LAYOUTS)
    return deliveries.unionByName(receipts)
