"""First and latest row per key by an explicit order, via partial aggregation.

``max``/``min`` over a struct have a map-side partial step, so a hot key is reduced before the shuffle instead of sorting
all of its rows in one task (as a ``row_number`` window would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _pick(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], latest: bool) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    # The order comes first in the compared row, so it is shuffled once and not beside the row.
    order = [c for c in order_cols if c not in keys]
    row = order_struct([*order, *(c for c in payload if c not in order)])
    agg = F.max(row) if latest else F.min(row)
    return df.groupBy(*keys).agg(agg.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols``."""
    return _pick(df, keys, order_cols, latest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order_cols``."""
    return _pick(df, keys, order_cols, latest=False)
