"""Documents of the order sync as rows of the ledger tables.

The sync's decisions become new ``sale_order``, ``purchase_order``,
``stock_move`` and ``invoice`` rows in exactly the ledger's schemas, child
lines nested as the ledger stores them, so the reports read imported orders
like any other. Every id is derived from the shop keys (see ``ids``):

* sub-key 0 of an order is its coupon line, 1 and up are its lines; purchases
  use the supplier's rank. Moves, pickings and invoices keep those of selling
  and those of buying apart;
* reversals use their own kinds with the sub-key of what they reverse.

Generated documents follow fixed rules: everything is booked in the base
currency at rate 1 in company 1, lines are taxed at the product's total tax
rate rounded to whole units, invoices and bills are dated on the send date and
refunds and returns on the cancel date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.functions.money import MONEY
from orderledger.operators import ids
from orderledger.operators.documents import COUPON_LINE, product_tax
from orderledger.sources.tables import SCHEMAS

GROUP, RETURN_MOVE, REFUND, REFUND_LINE, MOVE_LINE, RETURN_PICKING, RETURN_LINE = 13, 14, 15, 16, 17, 18, 19
COMPANY = 1


def _shape(df: DataFrame, table: str) -> DataFrame:
    """Columns of ``table`` in order, with its types; absent columns are NULL."""
    cols = []
    for f in SCHEMAS[table].fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _key(sub) -> Column:
    return ids.sub_key("order_no", sub)


def sale_order_rows(headers: DataFrame, lines: DataFrame, coupons: DataFrame, product: DataFrame,
                    backend: DataFrame) -> DataFrame:
    """New sale orders with their lines (coupon line included) for inserted orders.

    ``headers``: one row per order (``map_orders`` fields); ``lines``: the
    accepted order lines.
    """
    uom = product.select(F.col("id").alias("product_id"), "uom_id")
    item_lines = lines.join(uom, "product_id", "left").select(
        "backend_id", "order_no", "pos",
        F.struct(
            ids.derived_id(ids.SALE_LINE, "backend_id", _key("pos")).alias("id"), "product_id", "uom_id", "name",
            "quantity", "price_unit", "cost",
        ).alias("l"),
    )
    coupon_lines = coupons.join(uom, "product_id", "left").select(
        "backend_id", "order_no", F.lit(COUPON_LINE).alias("pos"),
        F.struct(
            ids.derived_id(ids.SALE_LINE, "backend_id", _key(COUPON_LINE)).alias("id"), "product_id", "uom_id",
            F.lit("Coupon").alias("name"), "quantity", "price_unit", F.lit(None).cast(MONEY).alias("cost"),
        ).alias("l"),
    )
    nested = item_lines.unionByName(coupon_lines).groupBy("backend_id", "order_no").agg(
        F.sort_array(F.collect_list(F.struct("pos", "l"))).alias("ls")
    ).select("backend_id", "order_no", F.col("ls.l").alias("order_line"))
    shops = backend.select(F.col("id").alias("backend_id"), "workflow_name")
    orders = headers.join(nested, ["backend_id", "order_no"]).join(shops, "backend_id", "left").select(
        ids.derived_id(ids.SALE_ORDER, "backend_id", "order_no").alias("id"), "name", "partner_id", "journal_id",
        "date_order", F.lit("sale").alias("state"), F.lit("invoiced").alias("invoice_status"), "workflow_name",
        "send_date", "cancel_date", "cancelled", "backend_id", F.col("order_no").cast("string").alias("external_id"),
        "order_line",
    )
    return _shape(orders, "sale_order")


def purchase_order_rows(purchases: DataFrame, sale_orders: DataFrame) -> DataFrame:
    """Confirmed purchases, one per order and supplier, named after the sale order."""
    origin = sale_orders.select("backend_id", F.col("external_id").cast("long").alias("order_no"),
                                F.col("name").alias("origin"))
    rows = purchases.join(origin, ["backend_id", "order_no"]).select(
        "purchase_id", "purchase_name", "origin", "supplier_id", "date_planned", "pos",
        F.struct(
            ids.derived_id(ids.PURCHASE_LINE, "backend_id", _key("pos")).alias("id"), "product_id",
            F.lit(None).cast("string").alias("name"), "quantity", "price_unit", "date_planned",
        ).alias("l"),
    )
    orders = rows.groupBy("purchase_id", "purchase_name", "origin", "supplier_id", "date_planned").agg(
        F.sort_array(F.collect_list(F.struct("pos", "l"))).alias("ls")
    ).select(
        F.col("purchase_id").alias("id"), F.col("purchase_name").alias("name"), "origin",
        F.col("supplier_id").alias("partner_id"), F.col("date_planned").alias("date_order"),
        F.lit("purchase").alias("state"), F.lit(COMPANY).alias("company_id"), F.col("ls.l").alias("order_line"),
    )
    return _shape(orders, "purchase_order")


def _done_lines(move_id: Column, kind: int = MOVE_LINE) -> Column:
    return F.array(F.struct(
        ids.child_id(kind, move_id).alias("id"), F.col("quantity").alias("qty_done"), F.lit("done").alias("state"),
    ))


def delivery_move_rows(lines: DataFrame, sale_orders: DataFrame) -> DataFrame:
    """One done delivery move per accepted line, all in one picking on the send date."""
    so = sale_orders.select(
        "backend_id", F.col("external_id").cast("long").alias("order_no"), F.col("id").alias("sale_order_id"),
        F.col("partner_id").alias("picking_partner_id"), F.col("send_date").alias("scheduled_date"),
    )
    moves = lines.join(so, ["backend_id", "order_no"]).withColumn(
        "id", ids.derived_id(ids.MOVE, "backend_id", _key(ids.selling("pos")))
    )
    return _shape(moves.select(
        "id", F.lit(COMPANY).alias("company_id"),
        ids.derived_id(ids.PICKING, "backend_id", _key(ids.selling(0))).alias("picking_id"),
        F.lit("outgoing").alias("picking_code"), "picking_partner_id", F.lit("done").alias("picking_state"),
        "scheduled_date", ids.derived_id(GROUP, "backend_id", _key(0)).alias("group_id"),
        F.col("sale_order_id").alias("group_sale_id"), "product_id",
        ids.derived_id(ids.SALE_LINE, "backend_id", _key("pos")).alias("sale_line_id"),
        "quantity", F.lit("done").alias("state"), _done_lines(F.col("id")).alias("move_lines"),
    ), "stock_move")


def receipt_move_rows(purchases: DataFrame) -> DataFrame:
    """One done receipt move per purchase line, one picking per purchase, on the planned date."""
    moves = purchases.withColumn("id", ids.derived_id(ids.MOVE, "backend_id", _key(ids.buying("pos"))))
    return _shape(moves.select(
        "id", F.lit(COMPANY).alias("company_id"),
        ids.derived_id(ids.PICKING, "backend_id", _key(ids.buying("supplier_rank"))).alias("picking_id"),
        F.lit("incoming").alias("picking_code"), F.col("supplier_id").alias("picking_partner_id"),
        F.lit("done").alias("picking_state"), F.col("date_planned").alias("scheduled_date"),
        ids.derived_id(GROUP, "backend_id", _key("supplier_rank")).alias("group_id"), "product_id",
        ids.derived_id(ids.PURCHASE_LINE, "backend_id", _key("pos")).alias("purchase_line_id"),
        "quantity", F.lit("done").alias("state"), _done_lines(F.col("id")).alias("move_lines"),
    ), "stock_move")


def _taxed(product: DataFrame, rows: DataFrame) -> DataFrame:
    subtotal = (F.col("quantity") * F.col("price_unit")).cast(MONEY)
    total = F.round(subtotal * (F.lit(1) + F.coalesce("tax_percent", F.lit(0)) / F.lit(100)), 0).cast(MONEY)
    return rows.join(product_tax(product), "product_id", "left").withColumn("price_subtotal", subtotal).withColumn(
        "price_total", total
    )


def _invoices(lines: DataFrame, header_cols: list[str]) -> DataFrame:
    """Group invoice line structs (with ``pos``) into invoice rows with their total."""
    return lines.groupBy(*header_cols).agg(
        F.sort_array(F.collect_list(F.struct("pos", "l"))).alias("ls"),
        F.sum("price_total").cast(MONEY).alias("amount_total"),
    ).withColumn("invoice_line", F.col("ls.l"))


def customer_invoice_rows(lines: DataFrame, coupons: DataFrame, sale_orders: DataFrame, product: DataFrame) -> DataFrame:
    """One opened customer invoice per delivered order, on delivered quantities, coupon line included."""
    so = sale_orders.select(
        "backend_id", F.col("external_id").cast("long").alias("order_no"), F.col("name").alias("origin"),
        "partner_id", F.to_date("send_date").alias("date_invoice"),
    )
    items = lines.select("backend_id", "order_no", "pos", "product_id", "quantity", "price_unit")
    coupon = coupons.select("backend_id", "order_no", F.lit(COUPON_LINE).alias("pos"), "product_id", "quantity",
                            "price_unit")
    taxed = _taxed(product, items.unionByName(coupon).join(so, ["backend_id", "order_no"]))
    structs = taxed.select(
        "backend_id", "order_no", "origin", "partner_id", "date_invoice", "pos", "price_total",
        F.struct(
            ids.derived_id(ids.INVOICE_LINE, "backend_id", _key(ids.selling("pos"))).alias("id"),
            "product_id", F.lit(None).cast("long").alias("purchase_line_id"),
            F.array(ids.derived_id(ids.SALE_LINE, "backend_id", _key("pos"))).alias("sale_line_ids"),
            F.lit("JPY").alias("currency"), "price_unit", "price_subtotal", "price_total",
        ).alias("l"),
    )
    inv = _invoices(structs, ["backend_id", "order_no", "origin", "partner_id", "date_invoice"])
    return _shape(inv.select(
        ids.derived_id(ids.INVOICE, "backend_id", _key(ids.selling(0))).alias("id"), F.lit(COMPANY).alias("company_id"),
        "partner_id", F.lit("out_invoice").alias("type"), F.lit("open").alias("state"),
        F.concat(F.lit("SINV/"), F.col("backend_id").cast("string"), F.lit("/"), F.col("order_no").cast("string"))
        .alias("number"),
        "origin", "date_invoice", "amount_total", F.lit("JPY").alias("currency"),
        F.lit(1).cast("decimal(16,8)").alias("exchange_rate"), "invoice_line",
    ), "invoice")


def bill_rows(purchases: DataFrame, product: DataFrame) -> DataFrame:
    """One opened vendor bill per purchase, billing every purchase line in full."""
    taxed = _taxed(product, purchases)
    structs = taxed.select(
        "backend_id", "order_no", "supplier_rank", "supplier_id", "purchase_name",
        F.to_date("date_planned").alias("date_invoice"), "pos", "price_total",
        F.struct(
            ids.derived_id(ids.INVOICE_LINE, "backend_id", _key(ids.buying("pos"))).alias("id"), "product_id",
            ids.derived_id(ids.PURCHASE_LINE, "backend_id", _key("pos")).alias("purchase_line_id"),
            F.array().cast("array<bigint>").alias("sale_line_ids"), F.lit("JPY").alias("currency"),
            "price_unit", "price_subtotal", "price_total",
        ).alias("l"),
    )
    inv = _invoices(structs, ["backend_id", "order_no", "supplier_rank", "supplier_id", "purchase_name", "date_invoice"])
    return _shape(inv.select(
        ids.derived_id(ids.INVOICE, "backend_id", _key(ids.buying("supplier_rank"))).alias("id"), F.lit(COMPANY).alias("company_id"),
        F.col("supplier_id").alias("partner_id"), F.lit("in_invoice").alias("type"), F.lit("open").alias("state"),
        F.concat(F.lit("SBILL/"), F.col("backend_id").cast("string"), F.lit("/"), F.col("order_no").cast("string"),
                 F.lit("-"), F.col("supplier_rank").cast("string")).alias("number"),
        F.col("purchase_name").alias("origin"), "date_invoice", "amount_total", F.lit("JPY").alias("currency"),
        F.lit(1).cast("decimal(16,8)").alias("exchange_rate"), "invoice_line",
    ), "invoice")


def return_move_rows(moves: DataFrame, cancel_dates: DataFrame) -> DataFrame:
    """A done reverse move for each given move, in one return picking per reversed picking.

    ``cancel_dates`` maps ``source_move_id`` to the ``scheduled_date`` of the return.
    """
    rows = moves.join(cancel_dates.withColumnRenamed("source_move_id", "id"), "id")
    return _shape(rows.select(
        ids.child_id(RETURN_MOVE, "id").alias("id"), "company_id",
        ids.child_id(RETURN_PICKING, "picking_id").alias("picking_id"),
        F.when(F.col("picking_code") == "outgoing", F.lit("incoming")).otherwise(F.lit("outgoing")).alias("picking_code"),
        "picking_partner_id", F.lit("done").alias("picking_state"), F.col("return_date").alias("scheduled_date"),
        "group_id", "group_sale_id", "product_id", "sale_line_id", "purchase_line_id", "quantity",
        F.lit("done").alias("state"),
        _done_lines(F.col("id"), RETURN_LINE).alias("move_lines"),
    ), "stock_move")


def refund_rows(invoices: DataFrame, refund_dates: DataFrame) -> DataFrame:
    """A full opened refund of each given invoice, copying its lines; its origin is the invoice number.

    ``refund_dates`` maps ``invoice_id`` to the refund's ``date_invoice``.
    """
    rows = invoices.join(refund_dates.withColumnRenamed("invoice_id", "id"), "id")
    lines = F.transform("invoice_line", lambda l: l.withField(
        "id", ids.child_id(REFUND_LINE, l["id"])
    ))
    return _shape(rows.select(
        ids.child_id(REFUND, "id").alias("id"), "company_id", "partner_id",
        F.when(F.col("type") == "out_invoice", F.lit("out_refund")).otherwise(F.lit("in_refund")).alias("type"),
        F.lit("open").alias("state"), F.concat(F.lit("R"), F.col("number")).alias("number"),
        F.col("number").alias("origin"), F.col("id").alias("refund_invoice_id"), F.col("refund_date").alias("date_invoice"),
        "amount_total", "currency", "exchange_rate", "mid", lines.alias("invoice_line"),
    ), "invoice")


def with_cancellations(sale_order: DataFrame, transitions: DataFrame) -> DataFrame:
    """The sale orders with the shop's cancellations applied: flag set, cancel date stored."""
    cancels = transitions.where(F.col("transition") == "cancel").select(
        F.col("sale_order_id").alias("id"), F.col("cancel_date").alias("_cancel_date")
    )
    hit = F.col("_cancel_date").isNotNull()
    return sale_order.join(cancels, "id", "left").select(*[
        F.when(hit, F.lit(True)).otherwise(F.col("cancelled")).alias("cancelled") if c == "cancelled"
        else F.when(hit, F.col("_cancel_date")).otherwise(F.col("cancel_date")).alias("cancel_date") if c == "cancel_date"
        else F.col(c)
        for c in sale_order.columns
    ])
