"""Readers for the ledger and shop-feed tables.

Every table is read with a declared schema, so nothing is inferred and a
column that changed type fails at the scan instead of deep inside a job.
Only the columns a job selects are read: Parquet column pruning (including
nested fields of the child lists) and predicate pushdown are left to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_money = T.DecimalType(20, 4)
_rate = T.DecimalType(16, 8)
_long = T.LongType()
_str = T.StringType()
_ntz = T.TimestampNTZType()
_ts = T.TimestampType()


def _s(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_backend": _s(
        ("id", _long), ("name", _str), ("tz", _str), ("sale_partner_id", _long),
        ("coupon_product_id", _long), ("workflow_name", _str),
        ("products_fetched_at", _ntz), ("orders_fetched_at", _ntz),
    ),
    "journal": _s(
        ("id", _long), ("name", _str), ("code", _str), ("company_id", _long),
        ("company_name", _str), ("feed_payment_type", _str),
    ),
    "route": _s(("id", _long), ("name", _str)),
    "partner": _s(
        ("id", _long), ("ref", _str), ("name", _str), ("is_supplier", T.BooleanType()),
        ("is_customer", T.BooleanType()), ("feed_supplier_id", _long),
        ("backend_id", _long), ("synced_at", _ntz),
    ),
    "product": _s(
        ("id", _long), ("template_id", _long), ("name", _str), ("default_code", _str),
        ("feed_item_id", _long), ("feed_supplier_id", _long), ("uom_id", _long),
        ("list_price", _money), ("cost", _money), ("invoice_policy", _str),
        ("route_ids", T.ArrayType(_long)),
        ("tax_percents", T.ArrayType(T.DecimalType(9, 4))),
        ("seller_ids", T.ArrayType(_s(
            ("id", _long), ("supplier_id", _long), ("sequence", T.IntegerType()),
            ("product_code", _str), ("price", _money),
        ))),
        ("backend_id", _long), ("synced_at", _ntz), ("created_on", T.DateType()),
        ("updated_on", T.DateType()),
    ),
    "sale_order": _s(
        ("id", _long), ("name", _str), ("partner_id", _long), ("journal_id", _long),
        ("date_order", _ntz), ("unified_number", _str), ("state", _str),
        ("invoice_status", _str), ("workflow_name", _str), ("send_date", _ntz),
        ("cancel_date", _ntz), ("cancelled", T.BooleanType()), ("backend_id", _long),
        ("external_id", _str),
        ("order_line", T.ArrayType(_s(
            ("id", _long), ("product_id", _long), ("uom_id", _long), ("name", _str),
            ("quantity", _money), ("price_unit", _money), ("cost", _money),
        ))),
    ),
    "purchase_order": _s(
        ("id", _long), ("name", _str), ("origin", _str), ("partner_id", _long),
        ("date_order", _ntz), ("state", _str), ("company_id", _long),
        ("order_line", T.ArrayType(_s(
            ("id", _long), ("product_id", _long), ("name", _str), ("quantity", _money),
            ("price_unit", _money), ("date_planned", _ntz),
        ))),
    ),
    "stock_move": _s(
        ("id", _long), ("company_id", _long), ("picking_id", _long),
        ("picking_code", _str), ("picking_partner_id", _long), ("picking_state", _str),
        ("scheduled_date", _ntz), ("group_id", _long), ("group_sale_id", _long),
        ("product_id", _long), ("sale_line_id", _long), ("purchase_line_id", _long),
        ("quantity", _money), ("state", _str),
        ("move_lines", T.ArrayType(_s(("id", _long), ("qty_done", _money), ("state", _str)))),
    ),
    "invoice": _s(
        ("id", _long), ("company_id", _long), ("partner_id", _long), ("type", _str),
        ("state", _str), ("number", _str), ("origin", _str), ("refund_invoice_id", _long),
        ("date_invoice", T.DateType()), ("amount_total", _money), ("currency", _str),
        ("exchange_rate", _rate), ("mid", _str),
        ("invoice_line", T.ArrayType(_s(
            ("id", _long), ("product_id", _long), ("purchase_line_id", _long),
            ("sale_line_ids", T.ArrayType(_long)), ("currency", _str),
            ("price_unit", _money), ("price_subtotal", _money), ("price_total", _money),
        ))),
    ),
    "payment": _s(
        ("id", _long), ("journal_id", _long), ("partner_id", _long), ("state", _str),
        ("payment_type", _str), ("payment_date", T.DateType()), ("amount", _money),
        ("currency", _str), ("exchange_rate", _rate), ("created_at", _ntz),
        ("invoice_ids", T.ArrayType(_long)), ("communication", _str),
    ),
    "shop_supplier_feed": _s(
        ("torihikisaki_id", _long), ("torihikisaki_cd", _str), ("torihikisaki_name", _str),
        ("backend_id", _long), ("fetched_at", _ts),
    ),
    "shop_item_feed": _s(
        ("item_id", _long), ("item_cd", _str), ("item_name", _str), ("teika", _str),
        ("shire_price", _str), ("torihikisaki_id", _long), ("regist_date", _str),
        ("update_date", _str), ("backend_id", _long), ("fetched_at", _ts),
    ),
    "shop_order_feed": _s(
        ("order_no", _long), ("backend_id", _long), ("fetched_at", _ts),
        ("order_disp_no", _str), ("kessai_id", T.IntegerType()), ("send_date", _str),
        ("cancel_date", _str), ("regist_date", _str), ("update_date", _str),
        ("free_item1", _str), ("is_teiki_header_flg", _str), ("coupon_waribiki", _str),
        ("order_details", T.ArrayType(_s(
            ("order_d_no", _long), ("item_id", _long), ("item_name", _str),
            ("quantity", _str), ("teika", _str), ("shire_price", _str),
        ))),
    ),
}

# Shop items bound to a product besides the one item that the product itself names.
BINDINGS = _s(("backend_id", _long), ("item_id", _long), ("product_id", _long), ("synced_at", _ntz))


def read_table(spark: SparkSession, root: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Read one table from ``root`` with its declared schema.

    A table is ``<root>/<name><suffix>``: a single Parquet file or a folder of
    part files (partitioned folders included); use ``suffix=""`` for folders
    named after the table alone.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}{suffix}")


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).invoice``."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root
        self.suffix = suffix
        self._cache: dict[str, DataFrame] = {}
        self._given: set[str] = set()

    def override(self, name: str, df: DataFrame) -> "Tables":
        """Use ``df`` as table ``name`` (for example a feed read from landed pages)."""
        if name not in SCHEMAS and name != "bindings":
            raise KeyError(name)
        self._cache[name] = df
        self._given.add(name)
        return self

    def replaced(self, **tables: DataFrame) -> "Tables":
        """A copy that uses the given tables; this object stays as it is."""
        copy = Tables(self.spark, self.root, self.suffix)
        copy._cache.update(self._cache)
        copy._given.update(self._given)
        for name, df in tables.items():
            copy.override(name, df)
        return copy

    def path_of(self, name: str) -> str | None:
        """Where table ``name`` is read from; ``None`` for a given DataFrame."""
        return None if name in self._given else f"{self.root.rstrip('/')}/{name}{self.suffix}"

    @property
    def bindings(self) -> DataFrame:
        """Further items of products; none unless given."""
        return self._cache.get("bindings", self.spark.createDataFrame([], BINDINGS))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.suffix)
        return self._cache[name]
