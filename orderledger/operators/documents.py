"""Documents that follow from imported and cancelled shop orders.

A newly imported order gets its coupon line, one confirmed purchase per
supplier (bought at the line's shop cost and planned for the send date), a
full receipt and an opened vendor bill per purchase, and one delivery with an
opened customer invoice. A cancelled order gets a return for each done
forward move and a full refund for each opened invoice and bill. Each step is
a set of joins and groupings over all orders at once; ids of created rows are
derived from the shop keys (see ``ids``), so a rerun creates the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderledger.functions.feedtime import SHOP_TZ, feed_time_to_utc
from orderledger.functions.money import MONEY, SUM_MONEY, feed_decimal, net_of_tax
from orderledger.operators import ids
from orderledger.operators.feed import eligible_orders
from orderledger.operators.ledger import invoice_lines, purchase_lines
from orderledger.operators.mapping import flatten_order_lines

COUPON_LINE = 0  # line position used for an order's coupon line


def order_headers(order_feed: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Header fields of each shop order from its latest eligible row.

    Equal landing times keep the greatest coupon text. Columns: ``backend_id,
    order_no, order_disp_no, send_date (UTC), coupon``.
    """
    latest = eligible_orders(order_feed).groupBy("backend_id", "order_no").agg(
        F.max(F.struct("fetched_at", "coupon_waribiki", "order_disp_no", "send_date")).alias("m")
    )
    return latest.select(
        "backend_id", "order_no", F.col("m.order_disp_no").alias("order_disp_no"),
        feed_time_to_utc("m.send_date", tz).alias("send_date"),
        feed_decimal("m.coupon_waribiki").alias("coupon"),
    )


def product_tax(product: DataFrame) -> DataFrame:
    """Total tax percent per product, adding its taxes without compounding."""
    total = F.aggregate(
        F.coalesce("tax_percents", F.array().cast("array<decimal(9,4)>")), F.lit(0).cast("decimal(19,4)"),
        lambda acc, p: (acc + F.coalesce(p, F.lit(0))).cast("decimal(19,4)"),
    )
    return product.select(F.col("id").alias("product_id"), total.alias("tax_percent"))


def coupon_lines(inserted: DataFrame, headers: DataFrame, backend: DataFrame, product: DataFrame) -> DataFrame:
    """One negative coupon line per inserted order whose coupon is above zero.

    The price is the coupon net of the coupon product's total tax, rounded
    half-up to 4 places. Columns: ``backend_id, order_no, product_id,
    quantity, price_unit``.
    """
    shops = backend.select(F.col("id").alias("backend_id"), F.col("coupon_product_id").alias("product_id"))
    return (
        headers.join(inserted.select("backend_id", "order_no"), ["backend_id", "order_no"], "left_semi")
        .where(F.col("coupon") > 0)
        .join(shops, "backend_id")
        .join(product_tax(product), "product_id", "left")
        .select(
            "backend_id", "order_no", "product_id", F.lit(1).cast(MONEY).alias("quantity"),
            (-net_of_tax("coupon", F.coalesce("tax_percent", F.lit(0)))).cast(MONEY).alias("price_unit"),
        )
    )


def product_suppliers(product: DataFrame, partner: DataFrame) -> DataFrame:
    """The partner each product is bought from: lowest id with the product's shop and supplier id."""
    partners = (
        partner.where(F.col("feed_supplier_id").isNotNull() & F.col("backend_id").isNotNull())
        .groupBy(F.col("backend_id").alias("p_backend_id"), "feed_supplier_id")
        .agg(F.min("id").alias("supplier_id"))
    )
    prods = product.where(F.col("feed_supplier_id").isNotNull() & (F.col("feed_supplier_id") != 0)).select(
        F.col("id").alias("product_id"), "template_id", F.col("backend_id").alias("p_backend_id"), "feed_supplier_id"
    )
    return prods.join(partners, ["p_backend_id", "feed_supplier_id"]).select("product_id", "template_id", "supplier_id")


def back_to_back_purchases(lines: DataFrame, inserted: DataFrame, headers: DataFrame, product: DataFrame,
                           partner: DataFrame) -> DataFrame:
    """Purchase lines bought from each line product's supplier for inserted orders.

    Lines of one order and supplier share one purchase named ``P_`` plus the
    order's display number, dated and planned on the send date.
    Columns: ``backend_id, order_no, pos, supplier_id, purchase_id,
    purchase_name, product_id, quantity, price_unit, date_planned``.
    """
    bought = (
        lines.join(inserted.select("backend_id", "order_no"), ["backend_id", "order_no"], "left_semi")
        .join(product_suppliers(product, partner).drop("template_id"), "product_id")
        .join(headers, ["backend_id", "order_no"])
    )
    rank = F.dense_rank().over(Window.partitionBy("backend_id", "order_no").orderBy("supplier_id"))
    return bought.withColumn("supplier_rank", rank).select(
        "backend_id", "order_no", "pos", "supplier_id", "supplier_rank",
        ids.derived_id(ids.PURCHASE, "backend_id", ids.sub_key("order_no", "supplier_rank")).alias("purchase_id"),
        F.concat(F.lit("P_"), F.col("order_disp_no")).alias("purchase_name"),
        "product_id", "quantity", F.col("cost").alias("price_unit"),
        F.col("send_date").alias("date_planned"),
    )


def receive_and_bill(purchases: DataFrame) -> DataFrame:
    """One full receipt and one opened vendor bill per purchase.

    Columns: ``backend_id, order_no, supplier_id, lines, received_qty,
    bill_subtotal, bill_type, bill_state``.
    """
    return purchases.groupBy("backend_id", "order_no", "supplier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast(SUM_MONEY).alias("received_qty"),
        F.sum(F.col("quantity") * F.col("price_unit")).cast(SUM_MONEY).alias("bill_subtotal"),
    ).select(
        "backend_id", "order_no", "supplier_id", "lines", "received_qty", "bill_subtotal",
        F.lit("in_invoice").alias("bill_type"), F.lit("open").alias("bill_state"),
    )


def deliver_and_invoice(lines: DataFrame, inserted: DataFrame, headers: DataFrame, coupons: DataFrame) -> DataFrame:
    """One delivery on the send date and one opened customer invoice per inserted order.

    Coupon lines are invoiced but not shipped. Columns: ``backend_id,
    order_no, delivered_qty, scheduled_date, invoice_subtotal, invoice_type,
    invoice_state``.
    """
    orders = inserted.select("backend_id", "order_no").join(
        lines.where(F.col("rejected")).select("backend_id", "order_no").distinct(),
        ["backend_id", "order_no"], "left_anti",
    )
    totals = lines.groupBy("backend_id", "order_no").agg(
        F.sum("quantity").alias("qty"), F.sum(F.col("quantity") * F.col("price_unit")).alias("subtotal"),
    )
    return (
        orders.join(totals, ["backend_id", "order_no"])
        .join(headers, ["backend_id", "order_no"])
        .join(coupons.select("backend_id", "order_no", F.col("price_unit").alias("coupon_price")),
              ["backend_id", "order_no"], "left")
        .select(
            "backend_id", "order_no", F.col("qty").cast(SUM_MONEY).alias("delivered_qty"),
            F.col("send_date").alias("scheduled_date"),
            (F.col("subtotal") + F.coalesce("coupon_price", F.lit(0))).cast(SUM_MONEY).alias("invoice_subtotal"),
            F.lit("out_invoice").alias("invoice_type"), F.lit("open").alias("invoice_state"),
        )
    )


def cancelled_orders(transitions: DataFrame) -> DataFrame:
    """Orders the shop cancelled since the snapshot: ``sale_order_id, cancel_date``."""
    return transitions.where(F.col("transition") == "cancel").select(
        "backend_id", "order_no", "sale_order_id", "cancel_date"
    )


def lowest_order(rows: DataFrame) -> DataFrame:
    """One row per ``id``: that of the lowest sale order, where several orders share a name."""
    others = [c for c in rows.columns if c not in ("id", "sale_order_id")]
    lowest = rows.groupBy("id").agg(F.min(F.struct("sale_order_id", *others)).alias("_row"))
    return lowest.select("id", "_row.*")


def return_moves(cancelled: DataFrame, sale_order: DataFrame, stock_move: DataFrame,
                 purchase_order: DataFrame) -> DataFrame:
    """A done reverse move for each done forward move of each cancelled order.

    Forward moves are the order's done deliveries and the done receipts of its
    purchases (found by origin). A move whose line already has a done move in
    the opposite direction has been returned before and is skipped.
    Columns: ``source_move_id, sale_order_id, source_picking_id, code,
    quantity, scheduled_date, state``.
    """
    orders = cancelled.join(
        sale_order.select(F.col("id").alias("sale_order_id"), F.col("name").alias("order_name")), "sale_order_id"
    )
    done = stock_move.where(F.col("state") == "done")
    deliveries = done.where(F.col("picking_code") == "outgoing").join(
        orders.select(F.col("sale_order_id").alias("group_sale_id"), "cancel_date"), "group_sale_id"
    ).withColumn("sale_order_id", F.col("group_sale_id"))
    purchase_of_line = purchase_lines(purchase_order).select("purchase_line_id", "purchase_order_id").join(
        purchase_order.select(F.col("id").alias("purchase_order_id"), F.col("origin").alias("order_name")),
        "purchase_order_id",
    )
    receipts = done.where(F.col("picking_code") == "incoming").join(purchase_of_line, "purchase_line_id").join(
        orders.select("order_name", "sale_order_id", "cancel_date"), "order_name"
    )
    cols = ["id", "picking_id", "picking_code", "sale_line_id", "purchase_line_id", "quantity",
            "sale_order_id", "cancel_date"]
    forward = lowest_order(deliveries.select(*cols).unionByName(receipts.select(*cols)))
    returned_sales = done.where(F.col("picking_code") == "incoming").select("sale_line_id").where(
        F.col("sale_line_id").isNotNull()).distinct()
    returned_purchases = done.where(F.col("picking_code") == "outgoing").select("purchase_line_id").where(
        F.col("purchase_line_id").isNotNull()).distinct()
    pending = forward.join(
        returned_sales.withColumn("_r", F.lit(True)), "sale_line_id", "left"
    ).join(
        returned_purchases.withColumn("_p", F.lit(True)), "purchase_line_id", "left"
    ).where(
        ~((F.col("picking_code") == "outgoing") & F.coalesce("_r", F.lit(False)))
        & ~((F.col("picking_code") == "incoming") & F.coalesce("_p", F.lit(False)))
    )
    return pending.select(
        F.col("id").alias("source_move_id"), "sale_order_id", F.col("picking_id").alias("source_picking_id"),
        F.when(F.col("picking_code") == "outgoing", F.lit("incoming")).otherwise(F.lit("outgoing")).alias("code"),
        "quantity", F.col("cancel_date").alias("scheduled_date"), F.lit("done").alias("state"),
    )


def credit_notes(cancelled: DataFrame, sale_order: DataFrame, invoice: DataFrame,
                 purchase_order: DataFrame) -> DataFrame:
    """A full opened refund for each opened invoice and bill of each cancelled order.

    Customer invoices are found by the order's name, vendor bills by the name
    of a purchase whose origin is the order's name. Drafts, cancelled
    documents and documents already refunded are left alone. Columns:
    ``invoice_id, sale_order_id, refund_type, amount_total, origin, state,
    date_invoice``.
    """
    orders = cancelled.join(
        sale_order.select(F.col("id").alias("sale_order_id"), F.col("name").alias("order_name")), "sale_order_id"
    )
    purchases = purchase_order.select(F.col("name").alias("purchase_name"), F.col("origin").alias("order_name"))
    open_docs = invoice.where(~F.col("state").isin("draft", "cancel")).join(
        invoice.where(F.col("refund_invoice_id").isNotNull()).select(F.col("refund_invoice_id").alias("id")),
        "id", "left_anti",
    )
    customer = open_docs.where(F.col("type") == "out_invoice").join(
        orders.select(F.col("order_name").alias("origin"), "sale_order_id", "cancel_date"), "origin"
    )
    vendor = open_docs.where(F.col("type") == "in_invoice").join(
        purchases.join(orders.select("order_name", "sale_order_id", "cancel_date"), "order_name")
        .select(F.col("purchase_name").alias("origin"), "sale_order_id", "cancel_date").distinct(),
        "origin",
    )
    cols = ["id", "type", "number", "amount_total", "sale_order_id", "cancel_date"]
    both = lowest_order(customer.select(*cols).unionByName(vendor.select(*cols)))
    return both.select(
        F.col("id").alias("invoice_id"), "sale_order_id",
        F.when(F.col("type") == "out_invoice", F.lit("out_refund")).otherwise(F.lit("in_refund")).alias("refund_type"),
        "amount_total", F.col("number").alias("origin"), F.lit("open").alias("state"),
        F.to_date("cancel_date").alias("date_invoice"),
    )
