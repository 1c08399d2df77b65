"""Landed shop-API pages as feed tables.

The shop's listing and detail endpoints return JSON arrays of up to 100
records with upper-case attribute names. Pages are landed as files, one
folder per entity, each file tagged by its shop and poll time. This reader
turns a folder of pages into the landed feed tables used by the sync jobs.
Every scalar is read as text and cast explicitly, because a quoted number
read with a numeric schema silently becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderledger.sources.tables import Tables

# Attribute names of each entity in the shop API, with the landed column each becomes.
API_FIELDS = {
    "supplier": {
        "TORIHIKISAKI_ID": "torihikisaki_id", "TORIHIKISAKI_CD": "torihikisaki_cd",
        "TORIHIKISAKI_NAME": "torihikisaki_name",
    },
    "item": {
        "ITEM_ID": "item_id", "ITEM_CD": "item_cd", "ITEM_NAME": "item_name", "TEIKA": "teika",
        "SHIRE_PRICE": "shire_price", "TORIHIKISAKI_ID": "torihikisaki_id", "REGIST_DATE": "regist_date",
        "UPDATE_DATE": "update_date",
    },
    "order": {
        "ORDER_NO": "order_no", "ORDER_DISP_NO": "order_disp_no", "KESSAI_ID": "kessai_id",
        "SEND_DATE": "send_date", "CANCEL_DATE": "cancel_date", "REGIST_DATE": "regist_date",
        "UPDATE_DATE": "update_date", "FREE_ITEM1": "free_item1", "IS_TEIKI_HEADER_FLG": "is_teiki_header_flg",
        "COUPON_WARIBIKI": "coupon_waribiki",
    },
}
DETAIL_FIELDS = {
    "ORDER_D_NO": "order_d_no", "ITEM_ID": "item_id", "ITEM_NAME": "item_name", "QUANTITY": "quantity",
    "TEIKA": "teika", "SHIRE_PRICE": "shire_price",
}
ID_COLUMNS = {"torihikisaki_id", "item_id", "order_no", "order_d_no"}


def _page_schema(entity: str) -> T.StructType:
    fields = [T.StructField(name, T.StringType(), True) for name in API_FIELDS[entity]]
    if entity == "order":
        detail = T.StructType([T.StructField(n, T.StringType(), True) for n in DETAIL_FIELDS])
        fields.append(T.StructField("order_details", T.ArrayType(detail), True))
    return T.StructType(fields + [
        T.StructField("backend_id", T.StringType(), True), T.StructField("fetched_at", T.StringType(), True),
    ])


def _typed(name: str, col: F.Column) -> F.Column:
    if name in ID_COLUMNS:
        return F.trim(col).try_cast("long")
    if name == "kessai_id":
        return F.trim(col).try_cast("int")
    return col


def read_feed_pages(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Landed API pages of ``entity`` (``supplier``, ``item`` or ``order``) as a feed table.

    Each page file holds a JSON array of records; the landing step adds
    ``backend_id`` and ``fetched_at`` (ISO text with zone) to every record.
    """
    raw = spark.read.schema(_page_schema(entity)).option("multiLine", True).json(path)
    cols = [_typed(dst, F.col(src)).alias(dst) for src, dst in API_FIELDS[entity].items()]
    if entity == "order":
        detail = F.transform("order_details", lambda d: F.struct(*[
            _typed(dst, d[src]).alias(dst) for src, dst in DETAIL_FIELDS.items()
        ]))
        cols.append(detail.alias("order_details"))
    cols += [F.trim("backend_id").try_cast("long").alias("backend_id"),
             F.col("fetched_at").try_cast("timestamp").alias("fetched_at")]
    return raw.select(*cols)


# Landed page folders under a pages root, per feed table.
PAGE_FOLDERS = {"shop_supplier_feed": "suppliers", "shop_item_feed": "items", "shop_order_feed": "orders"}
PAGE_ENTITIES = {"shop_supplier_feed": "supplier", "shop_item_feed": "item", "shop_order_feed": "order"}


def tables_with_pages(spark: SparkSession, ledger_root: str, pages_root: str, suffix: str = ".parquet") -> Tables:
    """Ledger tables from ``ledger_root`` with the three feeds read from landed pages.

    ``pages_root`` holds ``suppliers/``, ``items/`` and ``orders/`` folders of
    JSON pages; the result is used wherever the jobs take ``Tables``.
    """
    tables = Tables(spark, ledger_root, suffix)
    for table, folder in PAGE_FOLDERS.items():
        tables.override(table, read_feed_pages(spark, f"{pages_root.rstrip('/')}/{folder}", PAGE_ENTITIES[table]))
    return tables
