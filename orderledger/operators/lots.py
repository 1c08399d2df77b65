"""First in, first out: which received goods each shipment took.

Moves of a company and product are laid end to end on two lines, one of
received and one of shipped goods. Where a move ends on either line, the goods
before that point belong to one receipt and one shipment, and running counts
tell which. So every pair is found by its place, without comparing shipments
with receipts, and a product with very many moves is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.functions.money import SUM_MONEY
from orderledger.operators.positions import segmented_running_sums
from orderledger.sources.storage import materialize


def match_lots(moves: DataFrame) -> DataFrame:
    """``out_move_id, in_move_id, company_id, product_id, quantity`` for each shipment and receipt that share goods.

    ``moves`` has ``move_id, company_id, product_id, incoming, scheduled_date,
    quantity``; moves without a quantity above 0 are left out. Each side is taken
    by date, then id. Goods shipped beyond all receipts have no row.
    """
    lanes = moves.where("quantity > 0").withColumn("lane", F.struct("company_id", "product_id", "incoming"))
    placed = materialize(segmented_running_sums(
        lanes, "lane", [F.col(c) for c in ("lane", "scheduled_date", "move_id")], {"ends": F.col("quantity"), "nth": F.lit(1)}, SUM_MONEY,
    ).select("company_id", "product_id", "incoming", "move_id", (F.col("ends") - F.col("quantity")).cast(SUM_MONEY).alias("begins"),
             "ends", F.col("nth").cast("long").alias("nth")), "lots")
    points = segmented_running_sums(
        placed.select(F.struct("company_id", "product_id").alias("goods"), "ends", "incoming"), "goods",
        [F.col("goods"), F.col("ends"), F.col("incoming").desc()],
        {"received": F.col("incoming").cast("int"), "shipped": (~F.col("incoming")).cast("int")}, "long")
    # A point's own move is among those counted; the other side's move is the one after those that have ended.
    pairs = points.select(
        "goods.company_id", "goods.product_id", (F.col("received") + (~F.col("incoming")).cast("int")).alias("nth_in"),
        (F.col("shipped") + F.col("incoming").cast("int")).alias("nth_out"))

    def side(incoming: bool, name: str) -> DataFrame:
        return placed.where(F.col("incoming") == incoming).select(
            "company_id", "product_id", F.col("nth").alias(f"nth_{name}"), F.col("move_id").alias(f"{name}_move_id"),
            F.col("begins").alias(f"{name}_begins"), F.col("ends").alias(f"{name}_ends"))

    both = pairs.join(side(True, "in"), ["company_id", "product_id", "nth_in"]).join(side(False, "out"), ["company_id", "product_id", "nth_out"])
    shared = (F.least("in_ends", "out_ends") - F.greatest("in_begins", "out_begins")).cast(SUM_MONEY)
    return both.select("out_move_id", "in_move_id", "company_id", "product_id", shared.alias("quantity")).where("quantity > 0")
