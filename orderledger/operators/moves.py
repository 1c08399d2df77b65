"""Stock move selection for the delivery and receipt reports, and supplier codes."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.functions.feedtime import SHOP_TZ, local_day_bounds
from orderledger.operators.ledger import done_qty_of_move, has_done_line

SIDES = {
    # side: (forward picking code, line column that the move must carry)
    "sale": ("outgoing", "sale_line_id"),
    "purchase": ("incoming", "purchase_line_id"),
}


@dataclass(frozen=True)
class MoveRequest:
    """Filters of a delivery or receipt report. Empty tuples and ``None`` mean no filter.

    ``date_from``/``date_to`` are local calendar days of the picking's
    scheduled date in ``tz``; ``state`` keeps only billing in that state.
    """

    company_id: int = 1
    date_from: str | None = None
    date_to: str | None = None
    tz: str = SHOP_TZ
    state: str | None = None
    partner_ids: tuple[int, ...] = field(default_factory=tuple)
    customer_ids: tuple[int, ...] = field(default_factory=tuple)
    product_ids: tuple[int, ...] = field(default_factory=tuple)


def seed_moves(stock_move: DataFrame, side: str, request: MoveRequest) -> DataFrame:
    """Done moves of the company and direction that belong to a procurement group.

    Sales moves need the group's sale order, purchase moves a purchase line.
    The date range becomes a half-open UTC range on ``scheduled_date``, so the
    comparison is on the bare column and reaches the Parquet scan.
    """
    code, _ = SIDES[side]
    moves = stock_move.where(
        (F.col("state") == "done")
        & (F.col("company_id") == request.company_id)
        & (F.col("picking_code") == code)
        & F.col("group_id").isNotNull()
    )
    if side == "sale":
        moves = moves.where(F.col("group_sale_id").isNotNull())
    else:
        moves = moves.where(F.col("purchase_line_id").isNotNull())
    if request.date_from or request.date_to:
        start, end = local_day_bounds(request.date_from or "0001-01-01", request.date_to or "9999-12-30", request.tz)
        if request.date_from:
            moves = moves.where(F.col("scheduled_date") >= start)
        if request.date_to:
            moves = moves.where(F.col("scheduled_date") < end)
    if request.partner_ids:
        moves = moves.where(F.col("picking_partner_id").isin(*request.partner_ids))
    if side == "purchase" and request.product_ids:
        moves = moves.where(F.col("product_id").isin(*request.product_ids))
    return moves


def related_moves(stock_move: DataFrame, seed: DataFrame) -> DataFrame:
    """Every done move sharing a procurement group with a seed move, seed included."""
    groups = seed.select("group_id").distinct()
    return stock_move.where(F.col("state") == "done").join(groups, "group_id", "left_semi")


def done_quantity(stock_move: DataFrame, *cols: str) -> DataFrame:
    """Done quantity per move with a sale or purchase line and at least one done move line.

    Summed inside each move row from its nested move lines: no shuffle.
    Columns: ``move_id``, the chosen columns of the move, ``qty_done``.
    """
    return stock_move.where(
        (F.col("state") == "done")
        & (F.col("sale_line_id").isNotNull() | F.col("purchase_line_id").isNotNull())
        & has_done_line()
    ).select(F.col("id").alias("move_id"), *cols, done_qty_of_move().alias("qty_done"))


def supplier_prices(product: DataFrame) -> DataFrame:
    """Supplier price rows from the products' ``seller_ids`` lists, with the template.

    Variants repeat their template's list; the lookups below take minima, so
    repeated rows change nothing and need no de-duplication shuffle.
    """
    return product.select("template_id", F.explode("seller_ids").alias("s")).select(
        "template_id", F.col("s.id").alias("seller_id"), F.col("s.supplier_id").alias("supplier_id"),
        F.col("s.sequence").alias("sequence"), F.col("s.product_code").alias("product_code"),
        F.col("s.price").alias("price"),
    )


def supplier_code_by_vendor(product: DataFrame) -> DataFrame:
    """Per template and supplier, the code of the lowest sequence (NULL last), then seller id.

    Columns: ``template_id, supplier_id, product_code``.
    """
    coded = supplier_prices(product).where(F.col("product_code").isNotNull())
    best = F.min(F.struct(
        F.col("sequence").isNull().alias("a"), F.col("sequence").alias("b"),
        F.col("seller_id").alias("c"), F.col("product_code").alias("code"),
    ))
    return coded.groupBy("template_id", "supplier_id").agg(best.alias("m")).select(
        "template_id", "supplier_id", F.col("m.code").alias("product_code")
    )


def supplier_code_first(product: DataFrame) -> DataFrame:
    """Per template, the code of the lowest supplier id, then lowest sequence, then seller id.

    Columns: ``template_id, product_code``.
    """
    coded = supplier_prices(product).where(F.col("product_code").isNotNull())
    best = F.min(F.struct(
        F.col("supplier_id").isNull().alias("a0"), F.col("supplier_id").alias("a"),
        F.col("sequence").isNull().alias("b0"), F.col("sequence").alias("b"),
        F.col("seller_id").alias("c"), F.col("product_code").alias("code"),
    ))
    return coded.groupBy("template_id").agg(best.alias("m")).select(
        "template_id", F.col("m.code").alias("product_code")
    )
