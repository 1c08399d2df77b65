"""Edits that the shop made to orders after their import."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.functions.money import SUM_MONEY
from orderledger.operators.imports import order_transitions
from orderledger.operators.ledger import sale_lines
from orderledger.operators.mapping import flatten_order_lines
from orderledger.sources.storage import materialize
from orderledger.sources.tables import Tables


def _totals(negative: bool = False) -> list[Column]:
    quantity, price = (F.coalesce(c, F.lit(0)) for c in ("quantity", "price_unit"))
    # These widths keep all 8 decimals of the product.
    amount = quantity.cast("decimal(16,4)") * price.cast("decimal(21,4)")
    return [F.sum(-v if negative else v).cast(width).alias(name)
            for name, v, width in (("quantity", quantity, SUM_MONEY), ("amount", amount, "decimal(38,8)"))]


def order_edit_corrections(order_feed: DataFrame, sale_order: DataFrame, product: DataFrame, shop_backend: DataFrame) -> DataFrame:
    """Per imported order and product, what to add to the ledger to reach the shop's latest quantity and amount.

    Cancelled orders and those with an item that has no product are left out.
    The ledger's coupon lines and lines without a product have no counterpart
    in the shop's order details and are not compared.
    """
    order = ["backend_id", "order_no", "sale_order_id"]
    imported = order_transitions(order_feed, sale_order).where(F.col("transition") == "already_imported").select(*order)
    in_shop = materialize(
        flatten_order_lines(order_feed, product).where(~F.col("rejected")).join(imported, order[:2]).groupBy(*order, "product_id").agg(*_totals()),
        "shop-order-totals")
    coupons = shop_backend.select(F.col("id").alias("backend_id"), "coupon_product_id")
    compared = in_shop.select(*order).distinct().join(coupons, "backend_id", "left")
    in_ledger = sale_lines(sale_order).withColumnRenamed("order_id", "sale_order_id").where(F.col("product_id").isNotNull()).join(
        compared, "sale_order_id").where(~F.col("product_id").eqNullSafe(F.col("coupon_product_id"))).groupBy(*order, "product_id").agg(*_totals(negative=True))
    return in_shop.unionByName(in_ledger).groupBy(*order, "product_id").agg(
        F.sum("quantity").cast(SUM_MONEY).alias("qty_change"), F.sum("amount").cast(SUM_MONEY).alias("amount_change"),
    ).where("qty_change != 0 OR amount_change != 0")


def run_order_edit_corrections(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_edit_corrections(t.shop_order_feed, t.sale_order, t.product, t.shop_backend)
