"""Settling invoices from payments in order, each payment and invoice counted once.

What a link may settle depends on all earlier links of its payment and of its
invoice, so links are settled in rounds. A round settles, for each invoice,
the links up to the first whose payment has an earlier open link elsewhere,
and for each payment the links up to the first whose invoice has an earlier
open link. Running sums give all of these at once, so an invoice with very many
payments, or a payment of very many invoices, takes one round. The number of
rounds is that of alternations along a chain of payments that share invoices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderledger.functions.money import SUM_MONEY
from orderledger.operators.positions import segmented_running_sums
from orderledger.sources.storage import materialize

PAYMENT_ORDER = ("payment_date", "created_at", "payment_id")


def settlement_links(payment: DataFrame, invoice: DataFrame) -> DataFrame:
    """Posted incoming payments with each customer invoice of their currency that they name, drafts and cancelled ones left out."""
    invoices = invoice.where((F.col("type") == "out_invoice") & ~F.col("state").isin("draft", "cancel")).select(
        F.col("id").alias("invoice_id"), "currency", "date_invoice", F.col("amount_total").cast(SUM_MONEY).alias("unpaid"))
    return payment.where((F.col("state") == "posted") & (F.col("payment_type") == "inbound")).select(
        F.col("id").alias("payment_id"), "currency", "payment_date", "created_at", F.col("amount").cast(SUM_MONEY).alias("left"),
        F.explode(F.array_distinct("invoice_ids")).alias("invoice_id"),
    ).join(invoices, ["invoice_id", "currency"]).drop("currency")


def _money(value: Column) -> Column:
    return F.greatest(F.lit(0).cast(SUM_MONEY), value.cast(SUM_MONEY))


def _by_payment() -> Window:
    # A payment lists its invoices in its own row, so its links always fit in one task.
    return Window.partitionBy("payment_id").orderBy(F.col("date_invoice").asc_nulls_last(), "invoice_id")


def settle_round(links: DataFrame) -> DataFrame:
    """``allocated`` for the open links that this round can settle, NULL for the others."""
    ahead = _by_payment().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.row_number().over(_by_payment()) == 1
    summed = segmented_running_sums(
        links.withColumn("first", first), "invoice_id", [F.col(c) for c in ("invoice_id", *PAYMENT_ORDER)],
        {"waiting": F.when(F.col("first"), 0).otherwise(1), "paid": F.col("left"), "place": F.lit(1)}, SUM_MONEY)
    behind = F.sum(F.when(F.col("place") > 1, 1).otherwise(0)).over(ahead)
    owed = (F.sum("unpaid").over(ahead) - F.col("unpaid")).cast(SUM_MONEY)
    from_invoice = F.least(F.col("left"), (F.col("unpaid") - F.col("paid") + F.col("left")).cast(SUM_MONEY))
    from_payment = F.least(F.col("unpaid"), (F.col("left") - F.col("owed")).cast(SUM_MONEY))
    return summed.withColumns({"behind": behind, "owed": owed}).withColumn(
        "allocated", F.when(F.col("waiting") == 0, _money(from_invoice)).when(F.col("behind") == 0, _money(from_payment)),
    ).select(*links.columns, "allocated")


def allocate(links: DataFrame) -> DataFrame:
    """Settle links in the order of their payments, then of each payment's invoices.

    ``links`` has ``payment_id, payment_date, created_at, left`` (the payment's
    amount) and ``invoice_id, date_invoice, unpaid`` (the invoice's total).
    Returns ``payment_id, invoice_id, allocated, payment_left, invoice_unpaid``;
    the last two hold what remains right after the link. Amounts below zero count as nothing.
    """
    links = materialize(links.withColumns({c: _money(F.col(c)) for c in ("left", "unpaid")}), "links")
    still_open, settled = links, None
    while not still_open.isEmpty():
        done = materialize(settle_round(still_open), "settled")
        new = done.where("allocated IS NOT NULL")
        spent = new.groupBy("payment_id").agg(F.sum("allocated").alias("spent"))
        paid = new.groupBy("invoice_id").agg(F.sum("allocated").alias("received"))
        rest = done.where("allocated IS NULL").join(spent, "payment_id", "left").join(paid, "invoice_id", "left").withColumns({
            "left": (F.col("left") - F.coalesce("spent", F.lit(0))).cast(SUM_MONEY),
            "unpaid": (F.col("unpaid") - F.coalesce("received", F.lit(0))).cast(SUM_MONEY)}).drop("spent", "received")
        # With nothing left on either side a link settles nothing, whatever comes before it.
        rest = materialize(rest.withColumn("allocated", F.when((F.col("left") == 0) | (F.col("unpaid") == 0), F.lit(0).cast(SUM_MONEY))), "open")
        new = new.unionByName(rest.where("allocated IS NOT NULL")).select("payment_id", "invoice_id", "allocated")
        settled = new if settled is None else settled.unionByName(new)
        still_open = rest.where("allocated IS NULL").drop("allocated")
    if settled is None:
        settled = links.select("payment_id", "invoice_id", F.lit(0).cast(SUM_MONEY).alias("allocated"))
    whole = links.join(settled, ["payment_id", "invoice_id"])
    whole = segmented_running_sums(whole, "invoice_id", [F.col(c) for c in ("invoice_id", *PAYMENT_ORDER)], {"received": F.col("allocated")}, SUM_MONEY)
    spent = F.sum("allocated").over(_by_payment().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return whole.select(
        "payment_id", "invoice_id", "allocated", (F.col("left") - spent).cast(SUM_MONEY).alias("payment_left"),
        (F.col("unpaid") - F.col("received")).cast(SUM_MONEY).alias("invoice_unpaid"))
