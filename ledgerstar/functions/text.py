"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (space, tab, newline, no-break space).
_WS = r"[\s\u001C-\u001F\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_EDGE_WHITESPACE = f"^{_WS}+|{_WS}+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces only; tabs stay part of the value."""
    return F.trim(col_(c))


def trim_whitespace(c: str | Column) -> Column:
    """Remove all leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(col_(c), _EDGE_WHITESPACE, "")


def blank_to(c: Column, default: str) -> Column:
    """Null or empty text becomes ``default``."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def clean_upper(c: str | Column, default: str, whitespace: bool = False) -> Column:
    """Trim, upper-case, and replace a blank result with ``default``."""
    trimmed = trim_whitespace(c) if whitespace else trim_spaces(c)
    return F.upper(blank_to(trimmed, default))


def clean_contact(c: str | Column, default: str = "N/A", whitespace: bool = False) -> Column:
    """Trim and keep case; a blank result becomes ``default``."""
    trimmed = trim_whitespace(c) if whitespace else trim_spaces(c)
    return blank_to(trimmed, default)


def full_name(first: str | Column, last: str | Column) -> Column:
    """Upper-cased ``trim(first) + ' ' + trim(last)``; the space always stays."""
    return F.upper(F.concat(F.coalesce(trim_spaces(first), F.lit("")), F.lit(" "),
                            F.coalesce(trim_spaces(last), F.lit(""))))


def clean_tag(c: str | Column) -> Column:
    """A lineage tag usable as a folder name: missing is 'unknown', slashes become '_'."""
    return F.translate(F.coalesce(col_(c), F.lit("unknown")), "/\\", "__")
