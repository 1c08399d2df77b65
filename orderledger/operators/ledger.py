"""Child rows and bridges of the ledger tables.

The ledger stores an order's lines, an invoice's lines, a move's move lines
and a payment's invoices as lists inside the parent row. These helpers turn
them into flat DataFrames with ``explode``: a narrow, per-row step that never
shuffles, so the parent table's partitioning is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sale_lines(sale_order: DataFrame) -> DataFrame:
    """One row per sale order line: ``sale_line_id, order_id`` and the line's fields."""
    return sale_order.select(
        F.col("id").alias("order_id"), F.explode("order_line").alias("l")
    ).select(
        F.col("l.id").alias("sale_line_id"), "order_id",
        F.col("l.product_id").alias("product_id"), F.col("l.uom_id").alias("uom_id"),
        F.col("l.name").alias("name"), F.col("l.quantity").alias("quantity"),
        F.col("l.price_unit").alias("price_unit"), F.col("l.cost").alias("cost"),
    )


def purchase_lines(purchase_order: DataFrame) -> DataFrame:
    """One row per purchase order line: ``purchase_line_id, purchase_order_id`` and fields."""
    return purchase_order.select(
        F.col("id").alias("purchase_order_id"), F.explode("order_line").alias("l")
    ).select(
        F.col("l.id").alias("purchase_line_id"), "purchase_order_id",
        F.col("l.product_id").alias("product_id"), F.col("l.name").alias("name"),
        F.col("l.quantity").alias("quantity"), F.col("l.price_unit").alias("price_unit"),
        F.col("l.date_planned").alias("date_planned"),
    )


INVOICE_HEADER = (
    "type", "state", "number", "origin", "refund_invoice_id", "company_id",
    "partner_id", "date_invoice", "amount_total", "currency", "exchange_rate",
)


def invoice_lines(invoice: DataFrame, header: tuple[str, ...] = INVOICE_HEADER) -> DataFrame:
    """One row per invoice line with the chosen invoice header columns.

    Line columns: ``invoice_line_id, product_id, purchase_line_id, sale_line_ids,
    line_currency, price_unit, price_subtotal, price_total``.
    """
    return invoice.select(
        F.col("id").alias("invoice_id"), *header, F.explode("invoice_line").alias("l")
    ).select(
        "invoice_id", *header,
        F.col("l.id").alias("invoice_line_id"), F.col("l.product_id").alias("product_id"),
        F.col("l.purchase_line_id").alias("purchase_line_id"),
        F.col("l.sale_line_ids").alias("sale_line_ids"),
        F.col("l.currency").alias("line_currency"), F.col("l.price_unit").alias("price_unit"),
        F.col("l.price_subtotal").alias("price_subtotal"),
        F.col("l.price_total").alias("price_total"),
    )


def sale_line_bridge(lines: DataFrame) -> DataFrame:
    """Invoice lines repeated once per distinct sale line they bill (``sale_line_id``)."""
    return lines.withColumn(
        "sale_line_id", F.explode(F.array_distinct("sale_line_ids"))
    ).drop("sale_line_ids")


def payment_invoices(payment: DataFrame, *cols: str) -> DataFrame:
    """One row per (payment, linked invoice): ``payment_id, invoice_id`` plus chosen columns."""
    return payment.select(
        F.col("id").alias("payment_id"), *cols,
        F.explode(F.array_distinct("invoice_ids")).alias("invoice_id"),
    )


def move_lines(stock_move: DataFrame, *cols: str) -> DataFrame:
    """One row per move line: ``move_id, move_line_id, qty_done, line_state`` plus chosen columns."""
    return stock_move.select(
        F.col("id").alias("move_id"), *cols, F.explode("move_lines").alias("ml")
    ).select(
        "move_id", *cols, F.col("ml.id").alias("move_line_id"),
        F.col("ml.qty_done").alias("qty_done"), F.col("ml.state").alias("line_state"),
    )


def done_qty_of_move() -> F.Column:
    """Sum of ``qty_done`` over a move's done move lines, computed inside the row.

    NULL when the move has no done line (or only NULL quantities), like a SQL
    ``SUM`` over no rows. Being a per-row expression, it needs no shuffle.
    """
    done = F.filter("move_lines", lambda m: (m["state"] == "done") & m["qty_done"].isNotNull())
    total = F.aggregate(
        done, F.lit(0).cast("decimal(38,4)"), lambda acc, m: (acc + m["qty_done"]).cast("decimal(38,4)")
    )
    return F.when(F.size(done) > 0, total)


def has_done_line() -> F.Column:
    return F.exists("move_lines", lambda m: m["state"] == "done")


def lowest_id_by(df: DataFrame, key: str, id_col: str = "id", alias: str | None = None) -> DataFrame:
    """For each non-NULL ``key``, the lowest ``id_col``: the first match of a ``limit=1`` lookup.

    A plain ``min`` aggregate, so it is combined map-side before the shuffle and
    a key shared by many rows costs no more than any other.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(id_col).alias(alias or id_col))
    )
