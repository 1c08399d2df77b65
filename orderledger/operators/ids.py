"""Ids of rows that the sync jobs create, derived from source keys.

A retried task or a replayed batch must create the same rows with the same
ids, so ids are never drawn from a counter, ``monotonically_increasing_id``
or a random source. Each created row kind has its own range:

    id = kind * 10**17 + backend_id * 10**15 + key

which holds up to 99 shops and shop keys below 10**15. Rows derived from an
order and a second key (a supplier, a line position) use
``order_key * 10**5 + sub`` as the key, for order keys below 10**10. Where
selling and buying create rows of the same kind, ``selling`` uses odd
sub-keys and ``buying`` even ones, so they never meet.
Keys outside these ranges stop the job instead of creating an id twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of created rows and their id ranges.
PARTNER, PRODUCT, TEMPLATE, SALE_ORDER, SALE_LINE = 1, 2, 3, 4, 5
PURCHASE, PURCHASE_LINE, PICKING, MOVE, INVOICE, INVOICE_LINE, SUPPLIER_PRICE = 6, 7, 8, 9, 10, 11, 12

_KIND = 10 ** 17
_BACKEND = 10 ** 15
_ORDER, _SUB = 10 ** 10, 10 ** 5


def _c(col) -> Column:
    if isinstance(col, str):
        return F.col(col)
    return F.lit(col) if isinstance(col, int) else col


def _within(value: Column, limit: int, what: str) -> Column:
    """``value``, or an error if it is not from 0 to below ``limit``."""
    outside = (value < 0) | (value >= F.lit(limit))
    return F.when(outside, F.raise_error(F.concat(F.lit(f"no id can be derived from {what} "), value.cast("string"))).cast("long")).otherwise(value)


def derived_id(kind: int, backend_id, key) -> Column:
    """Id of a created row of ``kind`` for a shop key."""
    if kind >= 92:
        raise ValueError("kind out of range")
    shop, own = _within(_c(backend_id).cast("long"), _KIND // _BACKEND, "shop"), _within(_c(key).cast("long"), _BACKEND, "key")
    return (F.lit(kind * _KIND) + shop * F.lit(_BACKEND) + own).cast("long")


def child_id(kind: int, source_id) -> Column:
    """Id of a row derived from another row (a move line, a return, a refund).

    ``kind * 10**17`` plus the source id below 10**17: unique as long as the
    ledger's own ids stay below 10**15, under every derived range.
    """
    return (F.lit(kind * _KIND) + _c(source_id).cast("long") % F.lit(_KIND)).cast("long")


def sub_key(key, sub) -> Column:
    """A key for the ``sub``-th row of an order key."""
    return _within(_c(key).cast("long"), _ORDER, "order") * F.lit(_SUB) + _within(_c(sub).cast("long"), _SUB, "position")


def selling(sub) -> Column:
    """The sub-key of a delivery or customer invoice row."""
    return _c(sub).cast("long") * 2 + 1


def buying(sub) -> Column:
    """The sub-key of a receipt or vendor bill row."""
    return _c(sub).cast("long") * 2
