"""Column expressions built from Spark built-ins (no Python UDFs).

Everything here returns a ``Column`` so it fuses into whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

__all__ = [
    "MONEY", "LEAST_MONEY", "FINALIZED_STATUSES", "COMPLETED_STATUSES", "FAILED_STATUSES",
    "ORDER_STATUSES", "PAYMENT_TYPES", "TIMESTAMP_PATTERN",
    "parse_zip_prefix", "parse_timestamp", "to_money", "whole_days_between",
    "calendar_days_between", "week_ending_sunday", "week_label", "period_start",
    "periods_between", "money_sum",
]

# Money is carried as a two-place decimal end to end; sums are cast back.
MONEY = DecimalType(18, 2)
LEAST_MONEY = Decimal("-9999999999999999.99")

# Order status sets: finalized orders must be paid; completed orders feed the
# sales series; failed orders must not keep a payment.
FINALIZED_STATUSES = ("delivered", "shipped", "invoiced")
COMPLETED_STATUSES = ("delivered", "shipped")
FAILED_STATUSES = ("canceled", "unavailable")
# Accepted values of order_status and payment_type.
ORDER_STATUSES = ("delivered", "approved", "canceled", "shipped", "invoiced",
                  "processing", "unavailable", "created")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DIGITS = r"^[0-9]+$"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_zip_prefix(c: Column | str) -> Column:
    """Zip prefix text as a base-10 bigint; leading zeros drop, anything else is NULL.

    Empty, blank or non-digit text and values beyond 64 bits give NULL rather
    than failing the job.
    """
    c = _col(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def parse_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as a UTC timestamp; unreadable text is NULL.

    Impossible dates (month 00, 30 February) and other shapes never fail.
    The shape is known, so a cast reads the text, several times faster than a pattern.
    """
    c = _col(c)
    return F.when(c.rlike(_TIMESTAMP_SHAPE), c.try_cast("timestamp"))


def to_money(c: Column | str, strict: bool = False) -> Column:
    """A two-place decimal, rounding halves away from zero."""
    c = _col(c)
    return c.cast(MONEY) if strict else c.try_cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of two-place decimals, kept at two places."""
    return F.sum(_col(c)).cast(MONEY)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (micros / F.lit(_MICROS_PER_DAY)).cast("bigint")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days between the UTC dates of two instants."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def week_ending_sunday(d: Column | str) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding date ``d``."""
    d = _col(d)
    return F.date_add(d, 6 - F.weekday(d))


def week_label(sunday: Column | str) -> Column:
    """``YYYY-Www`` for a week's Sunday: week of year counted from the first Monday.

    Days before the year's first Monday are week 00, as strftime's ``%W``.
    """
    d = _col(sunday)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.format_string("%04d-W%02d", F.year(d), week)


def period_start(d: Column | str, unit: str) -> Column:
    """First day of the week (starting Sunday), month, quarter or year of date ``d``."""
    d = _col(d)
    if unit == "week":
        return F.date_sub(d, F.dayofweek(d) - 1)
    if unit in ("month", "quarter", "year"):
        return F.trunc(d, unit)
    raise ValueError(f"unknown period unit: {unit!r}")


def periods_between(start: Column | str, end: Column | str, unit: str) -> Column:
    """Whole units between two period starts of the same unit."""
    start, end = _col(start), _col(end)
    if unit == "week":
        return (F.datediff(end, start) / 7).cast("bigint")
    months = F.months_between(end, start).cast("bigint")
    divisor = {"month": 1, "quarter": 3, "year": 12}.get(unit)
    if divisor is None:
        raise ValueError(f"unknown period unit: {unit!r}")
    return months if divisor == 1 else (months / divisor).cast("bigint")
