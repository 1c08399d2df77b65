"""Order sync: shipped shop orders into the ledger, with the documents that follow.

Transitions decide what each shop order needs. Inserted orders get their
lines, coupon line, back-to-back purchases, receipts, bills, delivery and
invoice; cancelled orders get returns and refunds. Orders that arrive
already cancelled are fulfilled first and then reversed, so they end with
the same documents as an order cancelled later.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.functions.feedtime import SHOP_TZ, is_absent
from orderledger.functions.money import SUM_MONEY
from orderledger.operators import ids
from orderledger.operators.documents import (
    back_to_back_purchases, cancelled_orders, coupon_lines, credit_notes, deliver_and_invoice, order_headers,
    product_suppliers, receive_and_bill, return_moves,
)
from orderledger.operators.feed import advance_cursor, changed_since, eligible_orders
from orderledger.operators.imports import ledger_orders, missing_dependencies, order_transitions
from orderledger.operators.ledger import done_qty_of_move, purchase_lines
from orderledger.operators.mapping import flatten_order_lines, map_orders, rejected_orders
from orderledger.operators.ledger_rows import (
    bill_rows, customer_invoice_rows, delivery_move_rows, purchase_order_rows, receipt_move_rows, refund_rows,
    return_move_rows, sale_order_rows, with_cancellations,
)
from orderledger.operators.moves import supplier_prices
from orderledger.plans.shop_sync import further_items, product_changes, replace_rows, supplier_changes, sync_products, sync_suppliers
from orderledger.sources.storage import new_folder, write_parquet
from orderledger.sources.tables import Tables


@dataclass
class OrderBatch:
    """The decisions of one order sync over a set of landed order rows."""

    transitions: DataFrame
    headers: DataFrame
    lines: DataFrame
    inserted: DataFrame
    coupons: DataFrame
    purchases: DataFrame


def plan_orders(order_feed: DataFrame, t: Tables, tz: str = SHOP_TZ,
                store: Callable[[str, DataFrame], DataFrame] | None = None) -> OrderBatch:
    """Decisions for the landed order rows; ``store`` writes the shared inputs once and reads them back."""
    transitions = order_transitions(order_feed, t.sale_order, tz)
    headers = order_headers(order_feed, tz)
    lines = flatten_order_lines(order_feed, t.product, t.bindings)
    if store is not None:
        transitions, headers, lines = (
            store("transitions", transitions), store("headers", headers), store("lines", lines)
        )
    inserted = transitions.where(F.col("transition") == "insert")
    coupons = coupon_lines(inserted, headers, t.shop_backend, t.product)
    purchases = back_to_back_purchases(lines.where(~F.col("rejected")), inserted, headers, t.product, t.partner)
    return OrderBatch(transitions, headers, lines, inserted, coupons, purchases)


def new_supplier_prices(lines: DataFrame, product: DataFrame, partner: DataFrame) -> DataFrame:
    """Supplier prices to add: (supplier, template, shop cost) of accepted lines not yet recorded."""
    candidates = (
        lines.where(~F.col("rejected"))
        .join(product_suppliers(product, partner), "product_id")
        .select("supplier_id", "template_id", F.col("cost").alias("price"))
        .distinct()
    )
    existing = supplier_prices(product).select("supplier_id", "template_id", "price").distinct()
    return candidates.join(existing, ["supplier_id", "template_id", "price"], "left_anti").select(
        "supplier_id", "template_id", "price", F.lit(None).cast("string").alias("product_code")
    )


def cancel_cascade(batch: OrderBatch, t: Tables, invoices: DataFrame) -> DataFrame:
    """Reversals of cancelled orders: returns of done moves and refunds of opened documents.

    Orders cancelled since the snapshot reverse their ledger documents.
    Orders that arrive already cancelled are first fulfilled (delivery,
    receipts, invoice and bills as for any new order) and each of those new
    documents is reversed in full, refunds by the total of the new invoice or
    bill in ``invoices``. Columns: ``backend_id, order_no, sale_order_id,
    document, source_id, reversal, quantity, amount, reversal_date``.
    """
    cancelled = cancelled_orders(batch.transitions)
    keys = cancelled.select("backend_id", "order_no", "sale_order_id")
    returns = return_moves(cancelled, t.sale_order, t.stock_move, t.purchase_order).join(keys, "sale_order_id")
    refunds = credit_notes(cancelled, t.sale_order, t.invoice, t.purchase_order).join(keys, "sale_order_id")
    out_cols = ["backend_id", "order_no", "sale_order_id", "document", "source_id", "reversal",
                "quantity", "amount", "reversal_date"]
    ledger = returns.select(
        "backend_id", "order_no", "sale_order_id",
        F.when(F.col("code") == "incoming", F.lit("delivery")).otherwise(F.lit("receipt")).alias("document"),
        F.col("source_move_id").alias("source_id"), F.lit("return").alias("reversal"),
        F.col("quantity").cast(SUM_MONEY).alias("quantity"), F.lit(None).cast(SUM_MONEY).alias("amount"),
        F.col("scheduled_date").alias("reversal_date"),
    ).unionByName(refunds.select(
        "backend_id", "order_no", "sale_order_id",
        F.when(F.col("refund_type") == "out_refund", F.lit("invoice")).otherwise(F.lit("bill")).alias("document"),
        F.col("invoice_id").alias("source_id"), F.col("refund_type").alias("reversal"),
        F.lit(None).cast(SUM_MONEY).alias("quantity"), F.col("amount_total").cast(SUM_MONEY).alias("amount"),
        F.col("date_invoice").cast("timestamp_ntz").alias("reversal_date"),
    ))

    arriving = batch.inserted.where(F.col("cancel_date").isNotNull()).select(
        "backend_id", "order_no", "cancel_date",
        ids.derived_id(ids.SALE_ORDER, "backend_id", "order_no").alias("sale_order_id"),
    )
    # Orders that arrive cancelled are imported in full first (when importable), then reversed
    # move by move and document by document, exactly as the import would have written them.
    delivered = deliver_and_invoice(batch.lines, arriving, batch.headers, batch.coupons).join(
        arriving, ["backend_id", "order_no"]
    )
    shipped = batch.lines.join(delivered.select("backend_id", "order_no", "sale_order_id", "cancel_date"),
                               ["backend_id", "order_no"])
    deliveries = shipped.select(
        "backend_id", "order_no", "sale_order_id", F.lit("delivery").alias("document"),
        ids.derived_id(ids.MOVE, "backend_id", ids.sub_key("order_no", ids.selling("pos"))).alias(
            "source_id"),
        F.lit("return").alias("reversal"), F.col("quantity").cast(SUM_MONEY).alias("quantity"),
        F.lit(None).cast(SUM_MONEY).alias("amount"), F.col("cancel_date").alias("reversal_date"),
    )
    bought = batch.purchases.join(delivered.select("backend_id", "order_no", "sale_order_id", "cancel_date"),
                                  ["backend_id", "order_no"])
    receipts = bought.select(
        "backend_id", "order_no", "sale_order_id", F.lit("receipt").alias("document"),
        ids.derived_id(ids.MOVE, "backend_id", ids.sub_key("order_no", ids.buying("pos"))).alias("source_id"),
        F.lit("return").alias("reversal"), F.col("quantity").cast(SUM_MONEY).alias("quantity"),
        F.lit(None).cast(SUM_MONEY).alias("amount"), F.col("cancel_date").alias("reversal_date"),
    )
    refunded = delivered.select(
        "backend_id", "order_no", "sale_order_id", F.lit("invoice").alias("document"),
        ids.derived_id(ids.INVOICE, "backend_id", ids.sub_key("order_no", ids.selling(0))).alias("source_id"),
        F.lit("out_refund").alias("reversal"), F.col("cancel_date").alias("reversal_date"),
    ).unionByName(bought.select(
        "backend_id", "order_no", "sale_order_id", F.lit("bill").alias("document"),
        ids.derived_id(ids.INVOICE, "backend_id", ids.sub_key("order_no", ids.buying("supplier_rank"))).alias("source_id"),
        F.lit("in_refund").alias("reversal"), F.col("cancel_date").alias("reversal_date"),
    ).distinct()).join(
        invoices.select(F.col("id").alias("source_id"), F.col("amount_total").cast(SUM_MONEY).alias("amount")), "source_id",
    ).withColumn("quantity", F.lit(None).cast(SUM_MONEY))
    return (ledger.select(*out_cols).unionByName(deliveries.select(*out_cols)).unionByName(receipts.select(*out_cols))
            .unionByName(refunded.select(*out_cols)))


@dataclass
class ImportDocuments:
    """Ledger rows written for the importable inserted orders of a batch."""

    delivered: DataFrame
    purchases: DataFrame
    sale_orders: DataFrame
    purchase_orders: DataFrame
    moves: DataFrame
    invoices: DataFrame


def import_documents(feed: DataFrame, batch: OrderBatch, t: Tables, tz: str = SHOP_TZ) -> ImportDocuments:
    """Sale orders, purchases, receipts, bills, deliveries and invoices of importable inserted orders.

    An inserted order is importable when none of its lines is rejected.
    """
    accepted = batch.lines.where(~F.col("rejected")).join(
        batch.inserted.select("backend_id", "order_no"), ["backend_id", "order_no"], "left_semi"
    )
    delivered = deliver_and_invoice(batch.lines, batch.inserted, batch.headers, batch.coupons)
    importable = delivered.select("backend_id", "order_no")
    purchases = batch.purchases.join(importable, ["backend_id", "order_no"], "left_semi")
    latest_rows = eligible_orders(feed).join(importable, ["backend_id", "order_no"], "left_semi").groupBy(
        "backend_id", "order_no"
    ).agg(F.max_by(F.struct(*feed.columns), "fetched_at").alias("o")).select("o.*")
    headers = map_orders(latest_rows, t.shop_backend, t.journal, tz)
    sale_orders = sale_order_rows(headers, accepted, batch.coupons, t.product, t.shop_backend)
    return ImportDocuments(
        delivered=delivered,
        purchases=purchases,
        sale_orders=sale_orders,
        purchase_orders=purchase_order_rows(purchases, sale_orders),
        moves=delivery_move_rows(accepted, sale_orders).unionByName(receipt_move_rows(purchases)),
        invoices=customer_invoice_rows(accepted, batch.coupons, sale_orders, t.product).unionByName(
            bill_rows(purchases, t.product)),
    )


def reversal_dates(reversals: DataFrame, kind: str) -> DataFrame:
    """Source ids and dates of the reversals of one kind (``return`` or ``refund``)."""
    if kind == "return":
        rows = reversals.where(F.col("reversal") == "return")
        return rows.select(F.col("source_id").alias("source_move_id"), F.col("reversal_date").alias("return_date"))
    rows = reversals.where(F.col("reversal").isin("out_refund", "in_refund"))
    return rows.select(F.col("source_id").alias("invoice_id"), F.to_date("reversal_date").alias("refund_date"))


def load_dependencies(dependencies: DataFrame, t: Tables, store: Callable[[str, DataFrame], DataFrame], tz: str = SHOP_TZ) -> Tables:
    """The ledger with the missing suppliers and items that have landed; only changed rows are written.

    ``dependencies`` is the result of ``missing_dependencies``. Cursors do not
    hold these records back: an item may have landed long before its first order.
    """
    def landed(feed: DataFrame, entity: str, key: str) -> DataFrame:
        wanted = dependencies.where(F.col("entity") == entity).select("backend_id", F.col("external_id").alias(key))
        return feed.join(wanted, ["backend_id", key], "left_semi")

    suppliers = sync_suppliers(landed(t.shop_supplier_feed, "supplier", "torihikisaki_id"), t.partner)
    partner = replace_rows(t.partner, store("ledger/partner", supplier_changes(suppliers, t.partner)[0]))
    from_start = t.shop_backend.withColumn("products_fetched_at", F.lit(None).cast("timestamp_ntz"))
    items = store("item_actions", sync_products(
        landed(t.shop_item_feed, "product", "item_id"), t.product, from_start, partner, tz, t.bindings))
    changed, bindings, _ = product_changes(items, t.product, partner, tz, t.route)
    return t.replaced(partner=partner, product=replace_rows(t.product, store("ledger/product", changed)),
                      bindings=t.bindings.unionByName(store("ledger/bindings", further_items(bindings))))


def sync_orders(t: Tables, tz: str = SHOP_TZ, base: str | None = None,
                retry: DataFrame | None = None) -> tuple[str, DataFrame]:
    """Import orders changed since each shop's order cursor and write every resulting table.

    Missing suppliers and items of these orders are loaded first, so that their
    lines find a product. An order that cannot be imported all the same is
    listed in the table ``rejects``; given as ``retry`` to the next run, it is
    tried again whatever the cursor says.

    Writes, in order: dependencies, the partners and products they change, new sale
    orders and lines, coupon lines, purchases, receipts and bills, deliveries
    and invoices, reversals, rejects, a per-order summary, and last the order
    cursor. Returns the folder and the summary read back from it, where orders
    not imported are ``rejected`` and have no id.
    """
    spark = t.spark
    feed = changed_since(t.shop_order_feed, t.shop_backend, tz, cursor_col="orders_fetched_at")
    if retry is not None:
        again = retry.where(F.col("entity") == "order").select(
            "backend_id", F.col("external_id").cast("long").alias("order_no")).distinct()
        key = ["backend_id", "order_no"]
        feed = feed.join(again, key, "left_anti").unionByName(t.shop_order_feed.join(again, key, "left_semi"))
    folder = new_folder(spark, "sync_orders", base)

    def out(name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, f"{folder}/{name}")

    dependencies = out("dependencies", missing_dependencies(feed, t.shop_item_feed, t.product, t.partner, t.bindings))
    t = load_dependencies(dependencies, t, out, tz)
    batch = plan_orders(feed, t, tz, store=out)
    batch.coupons = out("coupon_line", batch.coupons)
    batch.purchases = out("purchase_plan", batch.purchases)
    docs = import_documents(feed, batch, t, tz)
    out("delivery", docs.delivered)
    new_orders = out("ledger/sale_order", docs.sale_orders)
    out("ledger/purchase_order", docs.purchase_orders)
    new_moves = out("ledger/stock_move", docs.moves)
    new_invoices = out("ledger/invoice", docs.invoices)
    accepted = batch.lines.where(~F.col("rejected"))
    purchases = docs.purchases
    reversals = out("reversal", cancel_cascade(batch, t, new_invoices))
    out("ledger/stock_move_returns", return_move_rows(
        t.stock_move.unionByName(new_moves), reversal_dates(reversals, "return")))
    out("ledger/invoice_refunds", refund_rows(
        t.invoice.unionByName(new_invoices), reversal_dates(reversals, "refund")))
    out("ledger/sale_order_cancellations", with_cancellations(t.sale_order, batch.transitions).join(
        cancelled_orders(batch.transitions).select(F.col("sale_order_id").alias("id")), "id", "left_semi"))
    out("supplier_price", new_supplier_prices(accepted, t.product, t.partner))
    unknown = rejected_orders(batch.lines.join(batch.inserted, ["backend_id", "order_no"], "left_semi"))
    empty = batch.inserted.join(batch.lines, ["backend_id", "order_no"], "left_anti").join(
        new_orders.select("backend_id", F.col("external_id").cast("long").alias("order_no")), ["backend_id", "order_no"], "left_anti")
    rejects = out("rejects", unknown.unionByName(empty.select(
        "backend_id", F.lit("order").alias("entity"), F.col("order_no").cast("string").alias("external_id"),
        F.lit("no_details").alias("reason"))))

    lines_per_order = accepted.groupBy("backend_id", "order_no").agg(F.count(F.lit(1)).alias("lines"))
    purchases_per_order = purchases.groupBy("backend_id", "order_no").agg(
        F.count_distinct("purchase_id").alias("purchases"))
    reversals_per_order = reversals.groupBy("backend_id", "order_no").agg(F.count(F.lit(1)).alias("reversals"))
    left_out = rejects.select("backend_id", F.col("external_id").cast("long").alias("order_no"), F.lit(True).alias("left_out"))
    transition = F.when(F.col("left_out"), F.lit("rejected")).otherwise(F.col("transition"))
    summary = (
        batch.transitions.join(left_out, ["backend_id", "order_no"], "left")
        .withColumn("transition", transition)
        .join(lines_per_order, ["backend_id", "order_no"], "left")
        .join(purchases_per_order, ["backend_id", "order_no"], "left")
        .join(reversals_per_order, ["backend_id", "order_no"], "left")
        .select(
            "backend_id", "order_no", "transition",
            F.coalesce("sale_order_id", F.when(
                F.col("transition") == "insert", ids.derived_id(ids.SALE_ORDER, "backend_id", "order_no")
            )).alias("sale_order_id"),
            F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("purchases", F.lit(0)).alias("purchases"),
            F.coalesce("reversals", F.lit(0)).alias("reversals"),
        )
    )
    written = out("summary", summary)
    out("cursor", advance_cursor(t.shop_backend, t.shop_item_feed.where(F.lit(False)), t.shop_order_feed).where(
        F.col("entity") == "orders"))
    return folder, written


# Jobs over the tables under one folder -------------------------------------------------

def _batch(spark: SparkSession, root: str) -> tuple[Tables, OrderBatch]:
    t = Tables(spark, root)
    return t, plan_orders(t.shop_order_feed, t)


def run_coupon_lines(spark: SparkSession, root: str) -> DataFrame:
    _, b = _batch(spark, root)
    return b.coupons


def run_back_to_back_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines of newly imported orders; the confirmed purchase orders are written first."""
    t, b = _batch(spark, root)
    folder = new_folder(spark, "back_to_back_purchases")
    docs = import_documents(t.shop_order_feed, b, t)
    write_parquet(docs.purchase_orders, f"{folder}/purchase_order")
    return b.purchases.select(
        "backend_id", "order_no", "pos", "supplier_id", "purchase_name", "product_id", "quantity", "price_unit",
        "date_planned",
    )


def run_receive_and_bill(spark: SparkSession, root: str) -> DataFrame:
    """Receipts and bills of the purchases; receipt moves and vendor bills are written first."""
    t, b = _batch(spark, root)
    folder = new_folder(spark, "receive_and_bill")
    docs = import_documents(t.shop_order_feed, b, t)
    write_parquet(docs.moves.where(F.col("picking_code") == "incoming"), f"{folder}/stock_move")
    write_parquet(docs.invoices.where(F.col("type") == "in_invoice"), f"{folder}/invoice")
    return receive_and_bill(b.purchases)


def run_deliver_and_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and invoices of new orders; delivery moves and customer invoices are written first."""
    t, b = _batch(spark, root)
    folder = new_folder(spark, "deliver_and_invoice")
    docs = import_documents(t.shop_order_feed, b, t)
    write_parquet(docs.moves.where(F.col("picking_code") == "outgoing"), f"{folder}/stock_move")
    write_parquet(docs.invoices.where(F.col("type") == "out_invoice"), f"{folder}/invoice")
    return docs.delivered


def run_return_moves(spark: SparkSession, root: str) -> DataFrame:
    """Returns of cancelled orders; the return moves (one return picking per reversed picking) are written."""
    t, b = _batch(spark, root)
    moves = write_parquet(
        return_moves(cancelled_orders(b.transitions), t.sale_order, t.stock_move, t.purchase_order),
        new_folder(spark, "return_moves"),
    )
    dates = moves.select("source_move_id", F.col("scheduled_date").alias("return_date"))
    write_parquet(return_move_rows(t.stock_move, dates), new_folder(spark, "return_move_rows"))
    return moves.select("source_move_id", "sale_order_id", "code", "quantity", "scheduled_date", "state")


def run_credit_notes(spark: SparkSession, root: str) -> DataFrame:
    """Refunds of cancelled orders' documents; the refunds with their copied lines are written."""
    t, b = _batch(spark, root)
    notes = write_parquet(
        credit_notes(cancelled_orders(b.transitions), t.sale_order, t.invoice, t.purchase_order),
        new_folder(spark, "credit_notes"),
    )
    dates = notes.select("invoice_id", F.col("date_invoice").alias("refund_date"))
    write_parquet(refund_rows(t.invoice, dates), new_folder(spark, "credit_note_rows"))
    return notes


def run_cancel_cascade(spark: SparkSession, root: str) -> DataFrame:
    t, b = _batch(spark, root)
    return cancel_cascade(b, t, import_documents(t.shop_order_feed, b, t).invoices)


def run_new_supplier_prices(spark: SparkSession, root: str) -> DataFrame:
    t, b = _batch(spark, root)
    return new_supplier_prices(b.lines, t.product, t.partner)


def run_sync_orders(spark: SparkSession, root: str) -> DataFrame:
    _, summary = sync_orders(Tables(spark, root))
    return summary


def feed_round_trip_check(order_feed: DataFrame, t: Tables, tz: str = SHOP_TZ) -> DataFrame:
    """Whether orders imported from the feed reappear consistently in the stock and billing ledger.

    For every shop order known to the ledger: the feed's ordered quantity
    (latest details) against the quantity shipped net of returns, and the
    shop's cancellation against the ledger's; a cancelled order must have
    shipped nothing net. The feed's line amount, the quantity received from
    suppliers net of vendor returns and the invoiced amount net of refunds
    are reported beside them for review (invoices include tax, feed lines
    do not). Columns:
    ``backend_id, order_no, sale_order_id, feed_qty, shipped_qty,
    received_qty, feed_amount, invoiced_amount, feed_cancelled,
    ledger_cancelled, qty_ok, cancel_ok``.
    """
    lines = flatten_order_lines(order_feed, t.product)
    feed_totals = lines.groupBy("backend_id", "order_no").agg(
        F.sum("quantity").alias("feed_qty"), F.sum(F.col("quantity") * F.col("price_unit")).alias("feed_lines"),
    )
    cancelled = eligible_orders(order_feed).groupBy("backend_id", "order_no").agg(
        F.max(~is_absent("cancel_date")).alias("feed_cancelled")
    )
    known = ledger_orders(t.sale_order).withColumn("order_no", F.col("order_key").try_cast("long"))
    so = t.sale_order.select(F.col("id").alias("sale_order_id"), F.col("name").alias("order_name"))
    qty = F.coalesce(done_qty_of_move(), F.lit(0))
    signed = F.when(F.col("picking_code") == "outgoing", qty).otherwise(-qty)
    shipped = t.stock_move.where((F.col("state") == "done") & F.col("group_sale_id").isNotNull()).groupBy(
        F.col("group_sale_id").alias("sale_order_id")).agg(F.sum(signed).alias("shipped_qty"))
    po_of_line = purchase_lines(t.purchase_order).select("purchase_line_id", "purchase_order_id").join(
        t.purchase_order.select(F.col("id").alias("purchase_order_id"), F.col("origin").alias("order_name")),
        "purchase_order_id")
    received = t.stock_move.where((F.col("state") == "done") & F.col("purchase_line_id").isNotNull()).join(
        po_of_line, "purchase_line_id").groupBy("order_name").agg(
        F.sum(F.when(F.col("picking_code") == "incoming", qty).otherwise(-qty)).alias("received_qty"))
    inv = t.invoice.where(F.col("type").isin("out_invoice", "out_refund") & ~F.col("state").isin("draft", "cancel"))
    invoices = inv.where(F.col("type") == "out_invoice").select(F.col("id").alias("inv_id"), F.col("origin").alias("order_name"), "amount_total")
    refunds = inv.where(F.col("type") == "out_refund").select(F.col("refund_invoice_id").alias("inv_id"), F.col("amount_total").alias("refunded"))
    invoiced = invoices.join(refunds.groupBy("inv_id").agg(F.sum("refunded").alias("refunded")), "inv_id", "left").groupBy(
        "order_name").agg(F.sum(F.col("amount_total") - F.coalesce("refunded", F.lit(0))).alias("invoiced_amount"))
    rows = (
        known.join(feed_totals, ["backend_id", "order_no"])
        .join(cancelled, ["backend_id", "order_no"], "left")
        .join(so, "sale_order_id")
        .join(shipped, "sale_order_id", "left")
        .join(received, "order_name", "left")
        .join(invoiced, "order_name", "left")
    )
    zero = F.lit(0)
    return rows.select(
        "backend_id", "order_no", "sale_order_id",
        F.col("feed_qty").cast(SUM_MONEY).alias("feed_qty"),
        F.coalesce("shipped_qty", zero).cast(SUM_MONEY).alias("shipped_qty"),
        F.coalesce("received_qty", zero).cast(SUM_MONEY).alias("received_qty"),
        F.col("feed_lines").cast(SUM_MONEY).alias("feed_amount"),
        F.coalesce("invoiced_amount", zero).cast(SUM_MONEY).alias("invoiced_amount"),
        F.coalesce("feed_cancelled", F.lit(False)).alias("feed_cancelled"),
        F.col("ledger_cancelled"),
        F.when(F.coalesce("feed_cancelled", F.lit(False)), F.coalesce("shipped_qty", zero) == 0)
        .otherwise(F.coalesce("shipped_qty", zero) == F.col("feed_qty")).alias("qty_ok"),
        (F.coalesce("feed_cancelled", F.lit(False)) == F.col("ledger_cancelled")).alias("cancel_ok"),
    )


def run_feed_round_trip_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feed_round_trip_check(t.shop_order_feed, t)
