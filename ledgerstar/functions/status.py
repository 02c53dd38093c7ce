"""Order status vocabulary of the status dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstar.functions.text import col_, trim_spaces

# Status names with their fixed ids 1..5; id 1 (UNKNOWN) is the fallback.
STATUS_NAMES = ["UNKNOWN", "PENDING", "SHIPPED", "DELIVERED", "CANCELLED"]
UNKNOWN_STATUS_ID = 1


def status_id(c: str | Column) -> Column:
    """Status id of a raw status: trim spaces, upper-case, look up, else UNKNOWN."""
    names = F.array(*[F.lit(n) for n in STATUS_NAMES])
    pos = F.array_position(names, F.upper(trim_spaces(col_(c)))).cast("int")
    return F.when(pos > 0, pos).otherwise(F.lit(UNKNOWN_STATUS_ID))


def status_id_of(name: str) -> int:
    return STATUS_NAMES.index(name) + 1
