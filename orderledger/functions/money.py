"""Money, rates and feed numbers as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CURRENCY = "JPY"
MONEY = "decimal(20,4)"
SUM_MONEY = "decimal(38,4)"
BASE_MONEY = "decimal(38,12)"
# Widths for arithmetic on base amounts: wide enough for any ledger amount,
# narrow enough that adding two of them stays exact at 12 places.
LINE_BASE = "decimal(30,12)"
RUNNING_BASE = "decimal(36,12)"
RATE = "decimal(16,8)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def feed_decimal(col, dtype: str = MONEY) -> Column:
    """Feed price text trimmed and read as a decimal; blank or non-numeric gives NULL."""
    t = F.trim(_c(col))
    return F.when(t != "", t.try_cast(dtype))


def stock_to_base(amount, currency, rate, base: str = BASE_CURRENCY) -> Column:
    """Stock-report rule: a NULL or zero rate counts as 1; NULL or base currency is not converted."""
    a, cur = _c(amount), _c(currency)
    one = F.lit(1).cast("decimal(16,8)")  # a wider type would cost the product its last decimal
    r = F.coalesce(F.nullif(_c(rate), F.lit(0)), one)
    return F.when(cur.isNull() | (cur == base), a).otherwise(a * r).cast(BASE_MONEY)


def payment_to_base(amount, currency, rate, base: str = BASE_CURRENCY) -> Column:
    """Payment-report rule: base currency as is; otherwise amount times rate, NULL rate giving 0."""
    a = _c(amount)
    converted = F.coalesce(a * _c(rate), F.lit(0))
    return F.when(_c(currency) == base, a).otherwise(converted).cast(BASE_MONEY)


def line_tax(total, subtotal) -> Column:
    """Tax of an invoice line: total minus subtotal."""
    return (_c(total) - _c(subtotal)).cast(MONEY)


def net_of_tax(gross, percent) -> Column:
    """``gross / (1 + percent / 100)`` rounded half-up to 4 places."""
    return F.round(_c(gross) / (F.lit(1) + _c(percent) / F.lit(100)), 4).cast(MONEY)


def negate_when(cond: Column, col) -> Column:
    """``-col`` where ``cond`` holds, else ``col``; keeps the decimal type (no scale loss)."""
    c = _c(col)
    return F.when(cond, -c).otherwise(c)
