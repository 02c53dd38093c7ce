"""Casts that never raise: bad text gives null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstar.functions.text import col_

DIGITS = r"^[0-9]+\z"
MONEY = r"^[0-9]+(\.[0-9]{1,2})?\z"


def is_digits(c: str | Column) -> Column:
    return col_(c).rlike(DIGITS)


def is_money(c: str | Column) -> Column:
    return col_(c).rlike(MONEY)


def safe_long(c: str | Column) -> Column:
    return col_(c).try_cast("bigint")


def safe_int(c: str | Column) -> Column:
    return col_(c).try_cast("int")


def safe_decimal(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Decimal with rounding half up; null on junk or overflow."""
    return col_(c).try_cast(f"decimal({precision},{scale})")


def safe_float(c: str | Column, default: float = 0.0) -> Column:
    return F.coalesce(col_(c).try_cast("double"), F.lit(default))


def positive_id(c: str | Column) -> Column:
    """True when the text is ASCII digits whose value lies in (0, 2^63)."""
    value = safe_long(c)
    return is_digits(c) & value.isNotNull() & (value > 0)


def unit_price(total: str | Column, quantity: str | Column) -> Column:
    """Total / quantity rounded half up to two places; 0 without a usable quantity."""
    t, q = col_(total), col_(quantity)
    return (F.when(q > 0, F.round(t / q, 2)).otherwise(F.lit(0))
            .try_cast("decimal(10,2)"))
