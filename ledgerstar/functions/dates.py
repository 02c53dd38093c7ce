"""Date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstar.functions.text import col_, trim_spaces, trim_whitespace

# The lenient reader's layouts, tried in this order: ISO date, day first,
# month first, ISO date and time.
LENIENT_LAYOUTS = [
    ("iso", "yyyy-MM-dd"),
    ("day_first", "dd/MM/yyyy"),
    ("month_first", "MM/dd/yyyy"),
    ("iso_time", "yyyy-MM-dd HH:mm:ss"),
]

# English month and day names, as the calendar dimension shows them.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _parse(text: Column, pattern: str) -> Column:
    if "HH" in pattern:
        return F.to_date(F.try_to_timestamp(text, F.lit(pattern)))
    return F.try_to_date(text, pattern)


def lenient_layout(c: str | Column) -> Column:
    """Name of the first layout that reads the trimmed text (first 19 characters)."""
    text = F.substring(trim_whitespace(c), 1, 19)
    expr = F.lit(None).cast("string")
    for name, pattern in reversed(LENIENT_LAYOUTS):
        expr = F.when(_parse(text, pattern).isNotNull(), F.lit(name)).otherwise(expr)
    return expr


def lenient_date(c: str | Column) -> Column:
    """Date read by the first layout that fits, else null."""
    text = F.substring(trim_whitespace(c), 1, 19)
    return F.coalesce(*[_parse(text, pattern) for _, pattern in LENIENT_LAYOUTS])


def strict_date(c: str | Column) -> Column:
    """The load's own conversion: ``yyyy-MM-dd``, optionally followed by one space
    and ``HH:mm:ss``, after trimming spaces; the date part counts."""
    text = trim_spaces(c)
    return F.coalesce(_parse(text, "yyyy-MM-dd"), _parse(text, "yyyy-MM-dd HH:mm:ss"))


def week_of_year(d: str | Column) -> Column:
    """Week number where week 1 holds 1 January and weeks start on Sunday."""
    d = col_(d)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def month_name(d: str | Column) -> Column:
    return F.date_format(col_(d), "MMMM")


def day_name(d: str | Column) -> Column:
    return F.date_format(col_(d), "EEEE")


def is_weekend(d: str | Column) -> Column:
    """Saturday or Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(col_(d)).isin(1, 7)


def zoneless(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime, read without any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
