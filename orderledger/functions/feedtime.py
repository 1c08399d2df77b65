"""Shop feed date text and time-zone handling, as native Column expressions.

The shop sends local wall-clock text ``yyyy-MM-dd HH:mm:ss`` with an optional
fraction. NULL, blank and the zero date ``0000-00-00 00:00:00`` mean "absent";
any other text that does not parse is "bad". Parsed values are converted from
the shop's zone to UTC and kept as ``TIMESTAMP_NTZ`` holding UTC, like the
ledger's own timestamps. No Python UDF is involved, so the expressions stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_TZ = "Asia/Tokyo"

_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_ZERO = r"^0000-00-00 00:00:00(\.0+)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_absent(col) -> Column:
    """True for NULL, blank or the zero date."""
    c = _c(col)
    return c.isNull() | (F.trim(c) == "") | c.rlike(_ZERO)


def _wall_clock(c: Column) -> Column:
    # Parse in the session zone and cast straight back: the result is the
    # written wall-clock as TIMESTAMP_NTZ, whatever the session zone is.
    parsed = F.try_to_timestamp(c, F.lit(_PATTERN))
    return F.when(c.rlike(_SHAPE), parsed.cast("timestamp_ntz"))


def feed_time_to_utc(col, tz: str = SHOP_TZ) -> Column:
    """Local feed text to a UTC ``TIMESTAMP_NTZ``; absent or bad text gives NULL."""
    c = _c(col)
    wall = _wall_clock(c)
    return F.when(~is_absent(c), F.convert_timezone(F.lit(tz), F.lit("UTC"), wall))


def is_bad_time(col) -> Column:
    """True when the text is present but is not a valid feed timestamp."""
    c = _c(col)
    return ~is_absent(c) & _wall_clock(c).isNull()


def utc_to_local(col, tz: str = SHOP_TZ) -> Column:
    """UTC ``TIMESTAMP_NTZ`` to local wall-clock ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _c(col))


def local_date(col, tz: str = SHOP_TZ) -> Column:
    """Local calendar date of a UTC ``TIMESTAMP_NTZ``."""
    return F.to_date(utc_to_local(col, tz))


def local_day_bounds(date_from: str, date_to: str, tz: str = SHOP_TZ) -> tuple[Column, Column]:
    """UTC bounds ``[start, end)`` covering local days ``date_from`` to ``date_to`` inclusive.

    The literals are converted, never the column, so the filter stays a plain
    range on the stored timestamp and is pushed to the Parquet scan.
    """
    start = F.convert_timezone(F.lit(tz), F.lit("UTC"), F.lit(f"{date_from} 00:00:00").cast("timestamp_ntz"))
    end = F.convert_timezone(
        F.lit(tz), F.lit("UTC"), F.date_add(F.lit(date_to).cast("date"), 1).cast("timestamp_ntz")
    )
    return start, end


def instant_to_ntz(col) -> Column:
    """A zoned ``TIMESTAMP`` (such as a feed's ``fetched_at``) as UTC ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _c(col).cast("timestamp_ntz"))


def utc_instant(text: str) -> Column:
    """A literal UTC time ``yyyy-MM-dd[ HH:mm:ss]`` as a zoned ``TIMESTAMP``, whatever the session zone."""
    full = text if " " in text else f"{text} 00:00:00"
    return F.lit(f"{full}Z").cast("timestamp")
