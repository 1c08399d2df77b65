"""Invoices to sale orders, payments related through refunds, running balances."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.functions.money import (
    BASE_MONEY, LINE_BASE, RUNNING_BASE, SUM_MONEY, negate_when, payment_to_base,
)
from orderledger.operators.ledger import lowest_id_by, payment_invoices
from orderledger.operators.positions import segmented_running_sums
from orderledger.operators.skew import skew_split_join

CUSTOMER_TYPES = ("out_invoice", "out_refund")
REFUND_TYPES = ("out_refund", "in_refund")


def invoice_order_link(invoice: DataFrame, sale_order: DataFrame) -> DataFrame:
    """Resolve every invoice to its sale order.

    An invoice's ``origin`` is an order name. A refund's ``origin`` is the
    number of the invoice it reverses, whose own ``origin`` is the order name.
    Each hop takes the lowest id among exact matches; a NULL key never matches.
    ``order_label`` is the matched name, else the origin used at the last hop,
    else ``''``. Columns: ``invoice_id, type, sale_order_id, order_label``.
    """
    by_name = lowest_id_by(sale_order.select("id", "name"), "name", alias="sale_order_id")
    by_number = lowest_id_by(invoice.select("id", "number"), "number", alias="reversed_id")
    reversed_origin = invoice.select(F.col("id").alias("reversed_id"), F.col("origin").alias("reversed_origin"))

    inv = invoice.select(F.col("id").alias("invoice_id"), "type", "origin")
    is_refund = F.col("type").isin(*REFUND_TYPES)
    refunds = (
        inv.where(is_refund)
        .join(by_number, F.col("origin") == F.col("number"), "left")
        .join(reversed_origin, "reversed_id", "left")
        .select(
            "invoice_id", "type",
            F.when(F.col("reversed_id").isNotNull(), F.col("reversed_origin"))
            .otherwise(F.col("origin")).alias("label_origin"),
            F.when(F.col("reversed_id").isNotNull(), F.col("reversed_origin")).alias("order_key"),
        )
    )
    invoices = inv.where(~is_refund | F.col("type").isNull()).select(
        "invoice_id", "type", F.col("origin").alias("label_origin"), F.col("origin").alias("order_key")
    )
    # Placeholder origins (such as a manual marker) can be shared by many invoices: split them off.
    return (
        skew_split_join(invoices.unionByName(refunds), by_name.withColumnRenamed("name", "order_key"), "order_key",
                        "left", key_source=invoice.select(F.col("origin").alias("order_key")))
        .select(
            "invoice_id", "type", "sale_order_id",
            F.coalesce("label_origin", F.lit("")).alias("order_label"),
        )
    )


@dataclass(frozen=True)
class PaymentRequest:
    """Filters of a payment report. Empty tuples and ``None`` dates mean no filter."""

    kind: str = "inbound"
    company_id: int = 1
    date_from: str | None = None
    date_to: str | None = None
    order_ids: tuple[int, ...] = field(default_factory=tuple)
    partner_ids: tuple[int, ...] = field(default_factory=tuple)
    journal_ids: tuple[int, ...] = field(default_factory=tuple)


def seed_payments(
    payment: DataFrame, invoice: DataFrame, journal: DataFrame, partner: DataFrame,
    request: PaymentRequest, link: DataFrame | None = None,
) -> DataFrame:
    """(payment, invoice) pairs that open a payment report.

    Posted payments of the requested type linked to a customer invoice or
    refund of the company, whose journal and invoice partner exist; optional
    payment dates, sale orders (needs ``link``) and payment partners.
    """
    pay = payment.where((F.col("state") == "posted") & (F.col("payment_type") == request.kind))
    if request.date_from:
        pay = pay.where(F.col("payment_date") >= F.lit(request.date_from).cast("date"))
    if request.date_to:
        pay = pay.where(F.col("payment_date") <= F.lit(request.date_to).cast("date"))
    if request.partner_ids:
        pay = pay.where(F.col("partner_id").isin(*request.partner_ids))
    inv = invoice.where(
        F.col("type").isin(*CUSTOMER_TYPES) & (F.col("company_id") == request.company_id)
    )
    pay = pay.join(journal.select(F.col("id").alias("journal_id")), "journal_id", "left_semi")
    inv = inv.join(partner.select(F.col("id").alias("partner_id")), "partner_id", "left_semi")
    pairs = payment_invoices(pay)
    inv = inv.select(F.col("id").alias("invoice_id"), F.col("refund_invoice_id"))
    if request.order_ids:
        if link is None:
            raise ValueError("an order filter needs the invoice-order link")
        inv = inv.join(
            link.where(F.col("sale_order_id").isin(*request.order_ids)).select("invoice_id"),
            "invoice_id", "left_semi",
        )
    return pairs.join(inv, "invoice_id")


def related_payments(seed: DataFrame, payment: DataFrame, invoice: DataFrame, kind: str = "inbound") -> DataFrame:
    """Posted payments brought in through refunds of the seed, one hop only.

    ``seed`` holds ``payment_id, invoice_id, refund_invoice_id``. Inbound:
    payments on invoices whose ``refund_invoice_id`` is an invoice of the seed;
    what else a seed payment pays brings in nothing. Outbound: payments on the invoices that the seed
    refunds reverse. Returns distinct ``payment_id`` not in the seed.
    """
    posted = payment.where(F.col("state") == "posted")
    seed_ids = seed.select("payment_id").distinct()
    if kind == "inbound":
        targets = invoice.select(F.col("id").alias("invoice_id"), F.col("refund_invoice_id")).join(
            seed.select(F.col("invoice_id").alias("refund_invoice_id")), "refund_invoice_id", "left_semi"
        ).select("invoice_id")
    else:
        targets = seed.where(F.col("refund_invoice_id").isNotNull()).select(
            F.col("refund_invoice_id").alias("invoice_id")
        )
    return (
        payment_invoices(posted)
        .join(targets.distinct(), "invoice_id", "left_semi")
        .select("payment_id")
        .distinct()
        .join(seed_ids, "payment_id", "left_anti")
    )


RESIDUAL_ORDER = ("invoice_id", "payment_date", "created_at", "payment_id")


def with_running_residual(rows: DataFrame) -> DataFrame:
    """Add ``residual`` and ``residual_base``: the invoice's balance after each payment.

    ``rows`` has one row per (payment, invoice) with ``invoice_id, type,
    amount_total, invoice_amount_base, payment_type, payment_date,
    created_at, payment_id, payment_amount, payment_amount_base``. The
    balance opens at +total for ``out_invoice`` and -total otherwise;
    inbound payments reduce it and outbound ones add to it, in (payment
    date, creation time, payment id) order. The running sums are taken over
    the global order partition by partition (see ``segmented_running_sums``),
    so an invoice with a very large number of payments is not one task.
    """
    inbound = F.col("payment_type") == "inbound"
    refund = F.col("type") != "out_invoice"
    summed = segmented_running_sums(
        rows, "invoice_id", [F.col(c) for c in RESIDUAL_ORDER],
        {
            "_paid": negate_when(inbound, "payment_amount").cast("decimal(20,4)"),
            "_paid_base": negate_when(inbound, F.col("payment_amount_base").cast(LINE_BASE)),
        },
        RUNNING_BASE,
    )
    return summed.withColumn(
        "residual", (negate_when(refund, "amount_total") + F.col("_paid")).cast(SUM_MONEY)
    ).withColumn(
        "residual_base",
        (negate_when(refund, F.col("invoice_amount_base").cast(LINE_BASE)) + F.col("_paid_base")).cast(BASE_MONEY),
    ).drop("_paid", "_paid_base")


def running_residual(payment: DataFrame, invoice: DataFrame) -> DataFrame:
    """Balance of each customer invoice over all posted payments linked to it.

    Columns: ``invoice_id, payment_id, residual, residual_base``.
    """
    pairs = payment_invoices(
        payment.where(F.col("state") == "posted"),
        "payment_type", "payment_date", "created_at",
        F.col("amount").alias("payment_amount"),
        payment_to_base("amount", "currency", "exchange_rate").alias("payment_amount_base"),
    )
    inv = invoice.where(F.col("type").isin(*CUSTOMER_TYPES)).select(
        F.col("id").alias("invoice_id"), "type", "amount_total",
        payment_to_base("amount_total", "currency", "exchange_rate").alias("invoice_amount_base"),
    )
    return with_running_residual(pairs.join(inv, "invoice_id")).select(
        "invoice_id", "payment_id", "residual", "residual_base"
    )
