"""Ledger monitoring: balances, fulfilment, matching, mixes and consistency checks.

Each function is one aggregate plan over the ledger tables. Per-row sums over
the nested child lists (order lines, move lines, tax lists) are computed inside
the row with higher-order functions, so only the cross-table roll-ups shuffle,
and every ``groupBy`` is combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.functions.feedtime import local_date
from orderledger.functions.labels import report_date
from orderledger.functions.money import BASE_MONEY, SUM_MONEY, negate_when, payment_to_base, stock_to_base
from orderledger.operators.ledger import (
    done_qty_of_move, invoice_lines, payment_invoices, purchase_lines, sale_line_bridge, sale_lines,
)
from orderledger.sources.tables import Tables




def _zero() -> Column:
    return F.lit(0)


def _sum0(col: Column, dtype: str = SUM_MONEY) -> Column:
    return F.coalesce(F.sum(col), _zero()).cast(dtype)


def link_purchase_orders(sale_order: DataFrame, purchase_order: DataFrame) -> DataFrame:
    """Purchase orders whose origin is the sale order's name; NULL when there is none."""
    po = purchase_order.select(F.col("id").alias("purchase_order_id"), F.col("origin").alias("name")).where(
        F.col("name").isNotNull()
    )
    return sale_order.select(F.col("id").alias("sale_order_id"), "name").join(po, "name", "left").select(
        "sale_order_id", "purchase_order_id"
    )


def workflow_queues(sale_order: DataFrame, stock_move: DataFrame, invoice: DataFrame) -> DataFrame:
    """Documents due for the next automatic workflow step, as ``(step, document_id)``.

    The step that marks invoiced orders done is switched off and adds nothing.
    """
    confirm = sale_order.where(F.col("state") == "draft").select(
        F.lit("confirm_order").alias("step"), F.col("id").alias("document_id")
    )
    pickings = stock_move.where(
        F.col("picking_state").isin("draft", "confirmed", "assigned") & F.col("picking_id").isNotNull()
    ).select(F.lit("validate_picking").alias("step"), F.col("picking_id").alias("document_id")).distinct()
    to_invoice = sale_order.where(
        F.col("state").isin("sale", "done") & (F.col("invoice_status") == "to invoice")
    ).select(F.lit("create_invoice").alias("step"), F.col("id").alias("document_id"))
    drafts = invoice.where((F.col("type") == "out_invoice") & (F.col("state") == "draft")).select(
        F.lit("validate_invoice").alias("step"), F.col("id").alias("document_id")
    )
    return confirm.unionByName(pickings).unionByName(to_invoice).unionByName(drafts)


def invoice_open_balance(invoice: DataFrame, payment: DataFrame, as_of: str) -> DataFrame:
    """Outstanding balance of each open customer invoice and refund as of a date."""
    day = F.lit(as_of).cast("date")
    inv = invoice.where(
        F.col("type").isin("out_invoice", "out_refund") & ~F.col("state").isin("draft", "cancel")
        & F.col("date_invoice").isNotNull() & (F.col("date_invoice") <= day)
    ).select(F.col("id").alias("invoice_id"), "type", "partner_id", "currency", "amount_total", "date_invoice")
    paid = (
        payment_invoices(
            payment.where((F.col("state") == "posted") & (F.col("payment_date") <= day)),
            "payment_type", "amount",
        )
        .join(inv.select("invoice_id"), "invoice_id", "left_semi")
        .groupBy("invoice_id")
        .agg(
            _sum0(F.when(F.col("payment_type") == "inbound", F.col("amount"))).alias("paid_in"),
            _sum0(F.when(F.col("payment_type") == "outbound", F.col("amount"))).alias("paid_out"),
        )
    )
    signed = F.when(F.col("type") == "out_invoice", F.col("amount_total")).otherwise(-F.col("amount_total"))
    return inv.join(paid, "invoice_id", "left").select(
        "invoice_id", "type", "partner_id", "currency",
        F.coalesce("paid_in", _zero()).cast(SUM_MONEY).alias("paid_in"),
        F.coalesce("paid_out", _zero()).cast(SUM_MONEY).alias("paid_out"),
        (signed - F.coalesce("paid_in", _zero()) + F.coalesce("paid_out", _zero())).cast(SUM_MONEY).alias("balance"),
        F.datediff(day, F.col("date_invoice")).cast("int").alias("days_open"),
    )


def _billed_sale_lines(invoice: DataFrame) -> DataFrame:
    return sale_line_bridge(
        invoice_lines(invoice.where((F.col("type") == "out_invoice") & (F.col("state") != "cancel")), header=())
    ).select("sale_line_id").distinct()


def unbilled_deliveries(stock_move: DataFrame, invoice: DataFrame, sale_order: DataFrame, tz: str) -> DataFrame:
    """Done outgoing sales moves whose sale line has no non-cancelled customer invoice line."""
    moves = stock_move.where(
        (F.col("state") == "done") & (F.col("picking_code") == "outgoing") & F.col("sale_line_id").isNotNull()
    )
    owners = sale_lines(sale_order).select("sale_line_id", F.col("order_id").alias("sale_order_id"))
    return (
        moves.join(_billed_sale_lines(invoice), "sale_line_id", "left_anti")
        .join(owners, "sale_line_id", "left")
        .select(
            F.col("id").alias("move_id"), "sale_order_id", "product_id", "quantity",
            local_date("scheduled_date", tz).alias("scheduled_day"),
        )
    )


def _order_invoices(sale_order: DataFrame, invoice: DataFrame) -> DataFrame:
    """Posted customer invoices (not draft, not cancelled) of each order, found by origin."""
    orders = sale_order.select(F.col("id").alias("sale_order_id"), F.col("name").alias("origin"))
    inv = invoice.where(
        (F.col("type") == "out_invoice") & ~F.col("state").isin("draft", "cancel") & F.col("origin").isNotNull()
    ).select(F.col("id").alias("invoice_id"), "origin", "amount_total")
    return orders.join(inv, "origin").select("sale_order_id", "invoice_id", "amount_total")


def _group_quantities(stock_move: DataFrame, value: Column) -> DataFrame:
    """Per sale order (procurement group's order): done outgoing minus done incoming ``value``."""
    signed = (
        F.when(F.col("picking_code") == "outgoing", value)
        .when(F.col("picking_code") == "incoming", -value)
    )
    return (
        stock_move.where((F.col("state") == "done") & F.col("group_sale_id").isNotNull())
        .groupBy(F.col("group_sale_id").alias("sale_order_id"))
        .agg(F.sum(signed).alias("qty"))
    )


def cancelled_order_netting(sale_order: DataFrame, stock_move: DataFrame, invoice: DataFrame) -> DataFrame:
    """Whether each cancelled sale order nets to zero shipped quantity and invoiced amount."""
    cancelled = sale_order.where(F.col("cancelled"))
    qty = _group_quantities(stock_move.join(
        cancelled.select(F.col("id").alias("group_sale_id")), "group_sale_id", "left_semi"
    ), F.col("quantity"))
    invoiced = _order_invoices(cancelled, invoice)
    refunds = invoice.where(
        (F.col("type") == "out_refund") & ~F.col("state").isin("draft", "cancel")
        & F.col("refund_invoice_id").isNotNull()
    ).select(F.col("refund_invoice_id").alias("invoice_id"), F.col("amount_total").alias("refunded"))
    refunded = invoiced.select("sale_order_id", "invoice_id").join(refunds, "invoice_id").groupBy(
        "sale_order_id"
    ).agg(F.sum("refunded").alias("refunded"))
    billed = invoiced.groupBy("sale_order_id").agg(F.sum("amount_total").alias("billed"))
    out = (
        cancelled.select(F.col("id").alias("sale_order_id"))
        .join(qty, "sale_order_id", "left")
        .join(billed, "sale_order_id", "left")
        .join(refunded, "sale_order_id", "left")
        .select(
            "sale_order_id",
            F.coalesce("qty", _zero()).cast(SUM_MONEY).alias("net_qty"),
            (F.coalesce("billed", _zero()) - F.coalesce("refunded", _zero())).cast(SUM_MONEY).alias("net_amount"),
        )
    )
    return out.withColumn("balanced", (F.col("net_qty") == 0) & (F.col("net_amount") == 0))


def order_fulfilment_status(sale_order: DataFrame, stock_move: DataFrame, invoice: DataFrame,
                            payment: DataFrame) -> DataFrame:
    """Ordered, delivered and invoiced quantities, invoiced and paid amounts per sale order."""
    ordered = F.aggregate(
        "order_line", F.lit(0).cast(SUM_MONEY),
        lambda acc, l: (acc + F.coalesce(l["quantity"], _zero())).cast(SUM_MONEY),
    )
    delivered = _group_quantities(stock_move, F.coalesce(done_qty_of_move(), _zero()))
    invoiced = _order_invoices(sale_order, invoice)
    invoiced_amount = invoiced.groupBy("sale_order_id").agg(F.sum("amount_total").alias("invoiced_amount"))
    paid = (
        payment_invoices(
            payment.where((F.col("state") == "posted") & (F.col("payment_type") == "inbound")), "amount"
        )
        .join(invoiced.select("sale_order_id", "invoice_id"), "invoice_id")
        .select("sale_order_id", "payment_id", "amount")
        .distinct()
        .groupBy("sale_order_id")
        .agg(F.sum("amount").alias("paid_amount"))
    )
    return (
        sale_order.select(F.col("id").alias("sale_order_id"), ordered.alias("ordered_qty"), "cancelled")
        .join(delivered, "sale_order_id", "left")
        .join(invoiced_amount, "sale_order_id", "left")
        .join(paid, "sale_order_id", "left")
        .select(
            "sale_order_id", "ordered_qty",
            F.coalesce("qty", _zero()).cast(SUM_MONEY).alias("delivered_qty"),
            F.coalesce("invoiced_amount", _zero()).cast(SUM_MONEY).alias("invoiced_amount"),
            F.coalesce("paid_amount", _zero()).cast(SUM_MONEY).alias("paid_amount"),
            "cancelled",
        )
    )


def three_way_match(purchase_order: DataFrame, stock_move: DataFrame, invoice: DataFrame) -> DataFrame:
    """Ordered, received and billed quantity and billed amount of each purchase line."""
    moves = stock_move.where((F.col("state") == "done") & F.col("purchase_line_id").isNotNull())
    qty = F.coalesce(done_qty_of_move(), _zero())
    received = moves.groupBy("purchase_line_id").agg(
        F.sum(
            F.when(F.col("picking_code") == "incoming", qty).when(F.col("picking_code") == "outgoing", -qty)
        ).alias("received")
    )
    bills = invoice_lines(
        invoice.where(F.col("type").isin("in_invoice", "in_refund") & (F.col("state") != "cancel")),
        header=("type",),
    ).where(F.col("purchase_line_id").isNotNull())
    is_refund = F.col("type") == "in_refund"
    line_qty = F.when(F.col("price_unit") != 0, F.col("price_subtotal") / F.col("price_unit"))
    billed = bills.groupBy("purchase_line_id").agg(
        F.sum(negate_when(is_refund, line_qty)).alias("billed_qty"),
        F.sum(negate_when(is_refund, "price_subtotal")).alias("billed_amount"),
    )
    out = (
        purchase_lines(purchase_order).select(
            "purchase_line_id", "purchase_order_id", F.col("quantity").alias("ordered_qty")
        )
        .join(received, "purchase_line_id", "left")
        .join(billed, "purchase_line_id", "left")
        .select(
            "purchase_line_id", "purchase_order_id", "ordered_qty",
            F.coalesce("received", _zero()).cast(SUM_MONEY).alias("received_qty"),
            F.coalesce("billed_qty", _zero()).cast(SUM_MONEY).alias("billed_qty"),
            F.coalesce("billed_amount", _zero()).cast(SUM_MONEY).alias("billed_amount"),
        )
    )
    return out.withColumn(
        "matched", (F.col("ordered_qty") == F.col("received_qty")) & (F.col("billed_qty") == F.col("received_qty"))
    )


def payment_method_mix(payment: DataFrame, journal: DataFrame) -> DataFrame:
    """Monthly posted payment totals per journal and payment type."""
    monthly = (
        payment.where(F.col("state") == "posted")
        .groupBy(F.trunc("payment_date", "month").alias("month"), "journal_id", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").cast(SUM_MONEY).alias("amount"),
            F.sum(payment_to_base("amount", "currency", "exchange_rate")).cast(BASE_MONEY).alias("amount_jpy"),
        )
    )
    jr = journal.select(F.col("id").alias("journal_id"), "feed_payment_type")
    return monthly.join(jr, "journal_id", "left").select(
        "month", "journal_id", "payment_type",
        F.coalesce("feed_payment_type", F.lit("")).alias("feed_payment_type"),
        "payments", "amount", "amount_jpy",
    )


def supplier_margin(invoice: DataFrame, partner: DataFrame) -> DataFrame:
    """Monthly billed purchase cost per supplier, net of vendor refunds, in base currency."""
    bills = invoice_lines(
        invoice.where(
            F.col("type").isin("in_invoice", "in_refund") & (F.col("state") != "cancel")
            & F.col("date_invoice").isNotNull()
        ),
        header=("type", "partner_id", "date_invoice", "currency", "exchange_rate"),
    ).where(F.col("purchase_line_id").isNotNull())
    is_refund = F.col("type") == "in_refund"
    monthly = bills.groupBy(
        F.col("partner_id").alias("supplier_id"), F.trunc("date_invoice", "month").alias("month")
    ).agg(
        F.count_distinct(F.when(F.col("type") == "in_invoice", F.col("invoice_id"))).alias("bills"),
        F.sum(negate_when(is_refund, stock_to_base("price_subtotal", "currency", "exchange_rate"))).cast(
            BASE_MONEY).alias("cost"),
    )
    names = partner.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return monthly.join(names, "supplier_id", "left").select(
        "supplier_id", "month", F.coalesce("supplier_name", F.lit("")).alias("supplier_name"), "bills", "cost"
    )


def duplicate_product_codes(product: DataFrame) -> DataFrame:
    """Product codes held by two or more products, with their ids and the one adoption picks."""
    return (
        product.where(F.col("default_code").isNotNull())
        .groupBy("default_code")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sort_array(F.collect_list("id")).alias("product_ids"),
            F.min("id").alias("adopted_id"),
        )
        .where(F.col("products") >= 2)
    )


def currency_exposure(invoice: DataFrame) -> DataFrame:
    """Monthly customer invoicing per currency, with counts of missing or zero rates."""
    inv = invoice.where(
        F.col("type").isin("out_invoice", "out_refund") & ~F.col("state").isin("draft", "cancel")
        & F.col("date_invoice").isNotNull()
    )
    is_refund = F.col("type") == "out_refund"
    missing = (F.col("currency") != "JPY") & (F.col("exchange_rate").isNull() | (F.col("exchange_rate") == 0))
    return inv.groupBy(F.trunc("date_invoice", "month").alias("month"), "currency").agg(
        F.sum(negate_when(is_refund, "amount_total")).cast(SUM_MONEY).alias("amount"),
        F.sum(negate_when(is_refund, payment_to_base("amount_total", "currency", "exchange_rate"))).cast(
            BASE_MONEY).alias("amount_base"),
        F.count(F.when(missing, F.lit(1))).alias("missing_rate"),
    )


def approx_payment_delay_quantiles(payment: DataFrame, invoice: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile days from invoice to payment per journal.

    ``percentile_approx`` keeps a bounded sketch per journal, so a journal
    holding most payments costs memory in the sketch size, not its row count.
    """
    pairs = payment_invoices(
        payment.where((F.col("state") == "posted") & (F.col("payment_type") == "inbound")),
        "journal_id", "payment_date",
    ).join(
        invoice.where((F.col("type") == "out_invoice") & F.col("date_invoice").isNotNull()).select(
            F.col("id").alias("invoice_id"), "date_invoice"
        ),
        "invoice_id",
    )
    delay = F.datediff("payment_date", "date_invoice")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return pairs.groupBy("journal_id").agg(F.count(F.lit(1)).alias("pairs"), q.alias("q")).select(
        "journal_id", "pairs",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def total_tax_percent(product: DataFrame) -> DataFrame:
    """Sum of each product's tax percentages, without compounding; none gives 0."""
    total = F.aggregate(
        F.coalesce("tax_percents", F.array().cast("array<decimal(9,4)>")), F.lit(0).cast("decimal(19,4)"),
        lambda acc, p: (acc + F.coalesce(p, _zero())).cast("decimal(19,4)"),
    )
    return product.select(F.col("id").alias("product_id"), total.alias("total_percent"))


def filter_summary(
    partners: DataFrame, journals: DataFrame, orders: DataFrame,
    chosen_partners: DataFrame, chosen_journals: DataFrame, chosen_orders: DataFrame,
    date_from: str | None, date_to: str | None,
) -> DataFrame:
    """Caption and value rows printed above a report, in caption order.

    The chosen ids are DataFrames of ``id``; ids that do not exist are ignored.
    Partners show ``ref``, else name; names are joined with ``, `` in id order.
    """
    spark = partners.sparkSession

    def joined(dim: DataFrame, chosen: DataFrame, label: Column) -> DataFrame:
        picked = dim.join(chosen.select("id").distinct(), "id", "left_semi")
        return picked.select("id", label.alias("label")).agg(
            F.expr("listagg(label, ', ') WITHIN GROUP (ORDER BY id)").alias("value")
        )

    dates = ""
    if date_from or date_to:
        fmt = [report_date(F.lit(d).cast("date")) if d else F.lit("") for d in (date_from, date_to)]
        dates_col = F.concat_ws(" ~ ", *fmt)
    else:
        dates_col = F.lit(dates)
    partner_label = F.when(F.col("ref").isNull() | (F.col("ref") == ""), F.col("name")).otherwise(F.col("ref"))
    parts = [
        spark.range(1).select(F.lit(1).alias("pos"), F.lit("Date").alias("caption"), dates_col.alias("value")),
        joined(partners, chosen_partners, partner_label).select(
            F.lit(2).alias("pos"), F.lit("Partner").alias("caption"), "value"),
        joined(journals, chosen_journals, F.col("name")).select(
            F.lit(3).alias("pos"), F.lit("Payment method").alias("caption"), "value"),
        joined(orders, chosen_orders, F.col("name")).select(
            F.lit(4).alias("pos"), F.lit("Order").alias("caption"), "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("pos").cast("int"), "caption", F.coalesce("value", F.lit("")).alias("value"))


# Jobs over the tables under one folder -------------------------------------------------

def run_link_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return link_purchase_orders(t.sale_order, t.purchase_order)


def run_workflow_queues(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return workflow_queues(t.sale_order, t.stock_move, t.invoice)


def run_invoice_open_balance(spark: SparkSession, root: str) -> DataFrame:
    """Balances as of 2025-09-30, the day before the ledger snapshot."""
    t = Tables(spark, root)
    return invoice_open_balance(t.invoice, t.payment, "2025-09-30")


def run_unbilled_deliveries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unbilled_deliveries(t.stock_move, t.invoice, t.sale_order, "Asia/Tokyo")


def run_cancelled_order_netting(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cancelled_order_netting(t.sale_order, t.stock_move, t.invoice)


def run_order_fulfilment_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_fulfilment_status(t.sale_order, t.stock_move, t.invoice, t.payment)


def run_three_way_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return three_way_match(t.purchase_order, t.stock_move, t.invoice)


def run_payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payment_method_mix(t.payment, t.journal)


def run_supplier_margin(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return supplier_margin(t.invoice, t.partner)


def run_duplicate_product_codes(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_product_codes(Tables(spark, root).product)


def run_currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    return currency_exposure(Tables(spark, root).invoice)


def run_approx_payment_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_payment_delay_quantiles(t.payment, t.invoice)


def run_total_tax_percent(spark: SparkSession, root: str) -> DataFrame:
    return total_tax_percent(Tables(spark, root).product)


def run_report_filter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Captions for dates 2024-01-01 to 2024-03-31, every supplier and every card journal."""
    t = Tables(spark, root)
    return filter_summary(
        t.partner, t.journal, t.sale_order,
        t.partner.where(F.col("is_supplier")).select("id"),
        t.journal.where(F.col("feed_payment_type") == "credit_card").select("id"),
        t.sale_order.where(F.lit(False)).select("id"),
        "2024-01-01", "2024-03-31",
    )
