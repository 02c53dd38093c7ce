"""Batch-sequence operators: as-of lookups and change detection per key.

Loads that "apply batches in order" are computed at once over many batches.
Inputs are first reduced to one row per (key, batch); a window per key then
covers at most one row per batch, however many raw rows a hot key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_by_batch(probe: DataFrame, versions: DataFrame, key: str, value_cols: Sequence[str],
                  batch: str = "batch_id") -> DataFrame:
    """For every distinct (key, batch) of ``probe``, the values of the latest
    version of that key written at or before that batch.

    Returns (key, batch, *value_cols); values are null when no version exists yet.
    Join the result back on (key, batch): a hot key spreads over many batches.
    """
    values = F.struct(*[F.col(c) for c in value_cols])
    value_type = versions.select(values.alias("v")).schema["v"].dataType
    asks = (probe.select(key, batch).distinct()
                 .withColumn("_ask", F.lit(1))
                 .withColumn("_val", F.lit(None).cast(value_type)))
    given = versions.select(key, batch, F.lit(0).alias("_ask"), values.alias("_val"))
    upto = (Window.partitionBy(key).orderBy(batch, "_ask")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (asks.unionByName(given)
                  .withColumn("_val", F.last("_val", ignorenulls=True).over(upto))
                  .filter(F.col("_ask") == 1))
    return filled.select(key, batch, *[F.col(f"_val.{c}").alias(c) for c in value_cols])


def mark_changes(seq: DataFrame, key: str, compare: Sequence[Column], batch: str = "batch_id",
                 name: str = "_changed") -> DataFrame:
    """Flag rows whose compared values differ from the previous row of the key.

    The first row of a key is flagged too; ``_prev`` keeps the previous values.
    """
    cmp = F.struct(*compare)
    w = Window.partitionBy(key).orderBy(batch)
    return (seq.withColumn("_cmp", cmp)
               .withColumn("_prev", F.lag("_cmp").over(w))
               .withColumn(name, F.col("_prev").isNull() | ~F.col("_cmp").eqNullSafe(F.col("_prev"))))


def chunked_lag(df: DataFrame, key: str, order_cols: Sequence[str], value: str,
                name: str = "prev", partitions: int | None = None) -> DataFrame:
    """``lag(value)`` per key in ``order_cols`` order, safe for hot keys.

    Rows are range-partitioned on (key, order); a key spanning several range
    partitions is split into chunks, each lagged on its own. The first row of a
    chunk then takes the last value of the key's previous chunk from a boundary
    table with one row per (key, chunk), joined on (key, chunk).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order_cols).withColumn("_chunk", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy(key, "_chunk").orderBy(*order_cols)
    local = (ranged.withColumn(name, F.lag(value).over(w))
                   .withColumn("_first", F.row_number().over(w) == 1))
    order = F.struct(*[F.col(c) for c in order_cols])
    ends = (local.groupBy(key, "_chunk").agg(F.max_by(F.col(value), order).alias("_last"))
                 .withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")))
                 .select(key, "_chunk", "_carry"))
    return (local.join(ends, [key, "_chunk"], "left")
                 .withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(name)))
                 .drop("_chunk", "_first", "_carry"))
