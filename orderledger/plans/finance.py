"""Money and stock over time: settlement, profit, price checks, month-end stock and the receipts behind shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderledger.functions.feedtime import SHOP_TZ, local_date
from orderledger.functions.money import BASE_MONEY, LINE_BASE, SUM_MONEY, negate_when, stock_to_base
from orderledger.operators.groups import linked_groups
from orderledger.operators.item_prices import item_price_history, prices_at
from orderledger.operators.ledger import invoice_lines, lowest_id_by, purchase_lines, sale_lines
from orderledger.operators.lots import match_lots
from orderledger.operators.moves import done_quantity
from orderledger.operators.settlement import allocate, settlement_links
from orderledger.operators.skew import skew_split_join
from orderledger.sources.storage import materialize
from orderledger.sources.tables import Tables


def order_profit(sale_order: DataFrame, purchase_order: DataFrame, invoice: DataFrame) -> DataFrame:
    """Per sale order, untaxed customer invoicing less vendor billing, both net of refunds, in base currency."""
    lines = invoice_lines(invoice.where(~F.col("state").isin("draft", "cancel"))).withColumn(
        "amount", negate_when(F.col("type").isin("out_refund", "in_refund"), stock_to_base("price_subtotal", "currency", "exchange_rate").cast(LINE_BASE)))
    sold = lines.where(F.col("type").isin("out_invoice", "out_refund")).select(
        "invoice_id", "invoice_line_id", "amount", F.explode(F.array_distinct("sale_line_ids")).alias("sale_line_id"))
    # An invoice line may bill several lines of one order and still counts once for it.
    revenue = sold.join(sale_lines(sale_order).select("sale_line_id", "order_id"), "sale_line_id").drop("sale_line_id").distinct().groupBy(
        "order_id").agg(F.sum("amount").alias("revenue"))
    order_of = purchase_order.select(F.col("id").alias("purchase_order_id"), "origin").join(
        lowest_id_by(sale_order, "name", alias="order_id").withColumnRenamed("name", "origin"), "origin")
    bought = purchase_lines(purchase_order).select("purchase_line_id", "purchase_order_id").join(order_of, "purchase_order_id")
    cost = lines.where(F.col("type").isin("in_invoice", "in_refund")).join(bought, "purchase_line_id").groupBy("order_id").agg(F.sum("amount").alias("cost"))
    zero = F.lit(0).cast(BASE_MONEY)
    totals = sale_order.select(F.col("id").alias("order_id")).join(revenue, "order_id", "left").join(cost, "order_id", "left").select(
        F.col("order_id").alias("sale_order_id"), F.coalesce("revenue", zero).cast(BASE_MONEY).alias("revenue_base"),
        F.coalesce("cost", zero).cast(BASE_MONEY).alias("cost_base"))
    return totals.withColumn("profit_base", (F.col("revenue_base").cast(LINE_BASE) - F.col("cost_base").cast(LINE_BASE)).cast(BASE_MONEY))


def order_price_check(sale_order: DataFrame, product: DataFrame, item_feed: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Each order line of a shop item beside the shop's own prices valid when the order was placed."""
    items = product.where(F.col("backend_id").isNotNull() & F.col("feed_item_id").isNotNull()).select(
        F.col("id").alias("product_id"), "backend_id", F.col("feed_item_id").alias("item_id"))
    lines = sale_order.select(F.col("id").alias("sale_order_id"), "date_order", F.explode("order_line").alias("l")).select(
        "sale_order_id", "date_order", F.col("l.id").alias("sale_line_id"), "l.product_id", "l.price_unit", "l.cost").join(items, "product_id")
    return prices_at(lines, item_price_history(item_feed, tz), "date_order").select(
        "sale_order_id", "sale_line_id", F.col("valid.list_price").alias("list_price"), F.col("valid.cost").alias("list_cost"),
        (F.col("price_unit") - F.col("valid.list_price")).cast(SUM_MONEY).alias("price_gap"),
        (F.col("cost") - F.col("valid.cost")).cast(SUM_MONEY).alias("cost_gap"))


def dated_stock_moves(stock_move: DataFrame, *cols: str) -> DataFrame:
    """Done incoming and outgoing moves that have a date, with ``qty_done`` and the chosen columns."""
    return done_quantity(stock_move, "company_id", "product_id", "picking_code", "scheduled_date", *cols).where(
        F.col("picking_code").isin("incoming", "outgoing") & F.col("scheduled_date").isNotNull())


def month_end_stock(stock_move: DataFrame, product: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Stock and its value per company and product at the end of every month from the first move on.

    Moves are summed by month first, so what follows has one row for each
    product and month, however many moves a product has.
    """
    monthly = dated_stock_moves(stock_move).groupBy("company_id", "product_id", F.trunc(local_date("scheduled_date", tz), "month").alias("month")).agg(
        *[F.coalesce(F.sum(F.when(F.col("picking_code") == code, F.col("qty_done"))), F.lit(0)).cast(SUM_MONEY).alias(name)
          for code, name in (("incoming", "received"), ("outgoing", "shipped"))])
    key = ["company_id", "product_id"]
    months = monthly.groupBy(*key).agg(F.min("month").alias("first")).select(
        *key, F.explode(F.sequence("first", monthly.select(F.max("month")).scalar(), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    zero = F.lit(0).cast(SUM_MONEY)
    filled = months.join(monthly, [*key, "month"], "left").select(*key, "month", *[F.coalesce(c, zero).alias(c) for c in ("received", "shipped")])
    so_far = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_hand = (F.sum("received").over(so_far) - F.sum("shipped").over(so_far)).cast(SUM_MONEY)
    cost = product.select(F.col("id").alias("product_id"), F.col("cost").cast("decimal(16,4)").alias("cost"))
    return filled.withColumn("on_hand", on_hand).join(cost, "product_id", "left").select(
        *key, "month", "received", "shipped", "on_hand", (F.col("on_hand").cast("decimal(21,4)") * F.col("cost")).cast("decimal(38,8)").alias("value"))


def trace_stock_lots(stock_move: DataFrame, purchase_order: DataFrame, product: DataFrame) -> DataFrame:
    """The receipts that each shipment's goods came from, first in, first out, with their cost.

    Goods cost what their purchase line says; those that came back from
    customers, or were bought without a price, cost what the product does.
    """
    moves = dated_stock_moves(stock_move, "purchase_line_id").withColumnRenamed("qty_done", "quantity").withColumn(
        "incoming", F.col("picking_code") == "incoming")
    lots = match_lots(moves.drop("purchase_line_id"))
    bought = purchase_lines(purchase_order).select("purchase_line_id", "price_unit")
    received = moves.where("incoming").select(F.col("move_id").alias("in_move_id"), "purchase_line_id").join(
        bought, "purchase_line_id", "left").select("in_move_id", "price_unit")
    costs = product.select(F.col("id").alias("product_id"), "cost")
    priced = skew_split_join(lots.join(received, "in_move_id"), costs, "product_id", "left", key_source=stock_move.select("product_id"))
    unit = F.coalesce("price_unit", "cost").cast("decimal(16,4)")
    return priced.select("out_move_id", "in_move_id", "company_id", "product_id", "quantity",
                         (F.col("quantity").cast("decimal(21,4)") * unit).cast("decimal(38,8)").alias("cost"))


def settlement_groups(invoice: DataFrame, payment: DataFrame) -> DataFrame:
    """Customer invoices, refunds and payments that settle each other, with each group's balance by currency.

    A payment links all invoices that it names, and a refund the invoice that it
    reverses. ``group_id`` is the group's lowest invoice id. A group is
    ``closed`` when it balances in every currency.
    """
    documents = invoice.where(F.col("type").isin("out_invoice", "out_refund") & ~F.col("state").isin("draft", "cancel")).select(
        F.col("id").alias("invoice_id"), "type", "refund_invoice_id", "currency", F.col("amount_total").cast(SUM_MONEY).alias("amount"))
    known = documents.select("invoice_id")
    named = payment.where(F.col("state") == "posted").select(
        F.col("id").alias("payment_id"), F.explode(F.array_distinct("invoice_ids")).alias("invoice_id")).join(known, "invoice_id", "left_semi")
    # A payment's invoices are all linked to its lowest one; they come from one row, so they fit in one task.
    named = materialize(named.withColumn("first_id", F.min("invoice_id").over(Window.partitionBy("payment_id"))), "payment-links")
    reversals = documents.where(F.col("type") == "out_refund").select(
        "invoice_id", F.col("refund_invoice_id").alias("first_id")).join(known.withColumnRenamed("invoice_id", "first_id"), "first_id", "left_semi")
    groups = linked_groups(named.select("invoice_id", "first_id").unionByName(reversals)).withColumnRenamed("id", "invoice_id")
    paid = payment.select(F.col("id").alias("payment_id"), "payment_type", "currency", F.col("amount").cast(SUM_MONEY).alias("amount")).join(
        named.where("invoice_id = first_id").select("payment_id", "invoice_id"), "payment_id")
    invoiced = documents.select("invoice_id", "currency", F.col("type").alias("kind"), negate_when(F.col("type") == "out_refund", "amount").alias("amount"))
    rows = invoiced.unionByName(paid.select("invoice_id", "currency", F.lit("payment").alias("kind"),
                                            negate_when(F.col("payment_type") == "inbound", "amount").alias("amount")))
    # Summed by invoice first: an invoice of very many payments then meets its group as one row.
    kinds = (("invoices", "out_invoice"), ("refunds", "out_refund"), ("payments", "payment"))
    by_invoice = rows.groupBy("invoice_id", "currency").agg(
        *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds], F.sum("amount").cast(SUM_MONEY).alias("balance"))
    totals = by_invoice.join(groups, "invoice_id", "left").groupBy(F.coalesce("group_id", "invoice_id").alias("group_id"), "currency").agg(
        *[F.sum(name).alias(name) for name, _ in kinds], F.sum("balance").cast(SUM_MONEY).alias("balance"))
    return totals.withColumn("closed", F.min(F.col("balance") == 0).over(Window.partitionBy("group_id")))


# Jobs over the tables under one folder -------------------------------------------------

def run_allocate_payments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return allocate(settlement_links(t.payment, t.invoice))


def run_order_profit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_profit(t.sale_order, t.purchase_order, t.invoice)


def run_item_price_history(spark: SparkSession, root: str) -> DataFrame:
    return item_price_history(Tables(spark, root).shop_item_feed)


def run_order_price_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_price_check(t.sale_order, t.product, t.shop_item_feed)


def run_month_end_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return month_end_stock(t.stock_move, t.product)


def run_trace_stock_lots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trace_stock_lots(t.stock_move, t.purchase_order, t.product)


def run_settlement_groups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return settlement_groups(t.invoice, t.payment)
