"""Quantile buckets without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.keys import ordered_index


def ntile_from_rank(rank: Column, n: Column, buckets: int) -> Column:
    """``ntile(buckets)`` from a 1-based rank among ``n`` rows: groups differ in
    size by at most one, the larger groups first."""
    base = F.floor(n / buckets)
    extra = n % buckets
    big = extra * (base + 1)
    return (F.when(rank <= big, F.floor((rank - 1) / (base + 1)) + 1)
             .otherwise(extra + F.floor((rank - big - 1) / base) + 1)).cast("int")


def ntile(df: DataFrame, order_cols: Sequence[str], buckets: int, name: str) -> DataFrame:
    """Bucket rows 1..``buckets`` by ``order_cols`` (which should be unique)."""
    ranked = ordered_index(df, order_cols, "_rank")
    total = df.count()
    return ranked.withColumn(name, ntile_from_rank(F.col("_rank"), F.lit(total), buckets)).drop("_rank")
