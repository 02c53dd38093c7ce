"""Stable surrogate keys: consecutive integers in a given order, computed in parallel.

A global ``row_number()`` window moves every row into one task. Instead the rows
are range-partitioned on the order columns, sorted within each partition and
checkpointed: planned twice, a range exchange may cut its ranges differently. A tiny table of per-partition counts (one row per partition) gives each partition
its starting offset, and the position inside the partition comes from
``monotonically_increasing_id``, which numbers rows in partition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_index(df: DataFrame, order_cols: Sequence[str], name: str, start: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + the 0-based rank of each row by ``order_cols``.

    ``order_cols`` should be unique per row, so the numbering is repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
                .checkpoint())
    # One row per partition: a bounded table, so the offsets window may be global.
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("bigint"))
                  .drop("_pid", "_pos", "_off"))


def block_index(df: DataFrame, outer: str, blocks: Sequence[str], order_cols: Sequence[str], name: str,
                start: int = 1, wanted: DataFrame | None = None) -> DataFrame:
    """The numbers of ``ordered_index`` for rows in small blocks: ``name`` = ``start`` + the rank of each row
    by ``outer``, ``blocks``, ``order_cols``. The first two must not be null.
    With ``wanted``, a short list of ``outer`` values, only their rows are returned, numbered among all rows.

    Only the blocks' row counts are added up, within each value of ``outer`` and then over these
    few values. The rows themselves are exchanged once, sorted within their block and not stored.
    """
    keys = [outer, *blocks]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))

    def earlier(rows: Window, column: str):
        return F.coalesce(F.sum(column).over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    before = (counts.groupBy(outer).agg(F.sum("_n").alias("_all"))
                    .select(outer, earlier(Window.orderBy(outer), "_all").alias("_before")))
    offsets = (counts.withColumn("_within", earlier(Window.partitionBy(outer).orderBy(*blocks), "_n"))
                     .join(F.broadcast(before), outer).select(*keys, (F.col("_before") + F.col("_within")).alias("_off")))
    if wanted is not None:
        df = df.join(F.broadcast(wanted), outer, "left_semi")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return (df.withColumn("_place", place).join(offsets, keys)
              .withColumn(name, (F.col("_off") + F.col("_place") + F.lit(start - 1)).cast("bigint"))
              .drop("_off", "_place"))


def max_key(df: DataFrame, key: str) -> int:
    """Largest existing key, 0 for an empty table (a single scalar reaches the driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def assign_new_keys(new_rows: DataFrame, order_cols: Sequence[str], key: str,
                    existing: DataFrame | None = None) -> DataFrame:
    """Give rows absent from ``existing`` the next keys after its maximum."""
    after = max_key(existing, key) if existing is not None else 0
    return ordered_index(new_rows, order_cols, key, start=after + 1)
