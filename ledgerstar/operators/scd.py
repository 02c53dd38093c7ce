"""Slowly changing dimensions over batch sequences.

Both merges take the dimension as stored and the incoming rows of any number
of later batches (one row per key and batch), and return the dimension as it
would be after applying those batches one at a time in batch order. A row of
a batch at or before the key's last write is ignored, so replaying a batch
that was already applied changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.operators.sequence import mark_changes

OPEN_END = "9999-12-31 00:00:00"


def scd1_merge(current: DataFrame, incoming: DataFrame, key: str, values: Sequence[str],
               compare: Sequence[Column], batch: str = "batch_id") -> tuple[DataFrame, DataFrame]:
    """Type 1 upsert.

    ``current``: key, values, created_batch_id, updated_batch_id.
    ``incoming``: key, batch, values; one row per key and batch.
    A key's row is overwritten (and ``updated_batch_id`` set) only when the
    ``compare`` expressions differ from the stored ones.

    Returns (dimension, writes); writes holds key, batch, values of every
    insert or overwrite, the change log that as-of lookups read.
    """
    since = current.select(key, F.col("updated_batch_id").alias("_since"))
    fresh = (incoming.join(since, key, "left")
                     .filter(F.col("_since").isNull() | (F.col(batch) > F.col("_since")))
                     .select(key, batch, *values, F.lit(0).alias("_stored")))
    touched = fresh.select(key).distinct()
    # Only keys with incoming rows take part in the sequence; the rest pass through.
    stored = (current.join(touched, key, "left_semi")
                     .select(key, F.col("updated_batch_id").alias(batch), *values, F.lit(1).alias("_stored")))
    seq = mark_changes(stored.unionByName(fresh), key, compare, batch)
    writes = (seq.filter((F.col("_stored") == 0) & F.col("_changed"))
                 .select(key, batch, *values))
    written = writes.select(key).distinct()
    base = current.select(key, *values, "created_batch_id", "updated_batch_id")
    candidates = (base.join(written, key, "left_semi")
                  .unionByName(writes.select(key, *values, F.lit(None).cast("bigint").alias("created_batch_id"),
                                             F.col(batch).alias("updated_batch_id"))))
    row = F.struct(*[F.col(v) for v in values])
    merged = (candidates.groupBy(key)
                        .agg(F.max_by(row, F.col("updated_batch_id")).alias("_row"),
                             F.min(F.coalesce("created_batch_id", "updated_batch_id")).alias("created_batch_id"),
                             F.max("updated_batch_id").alias("updated_batch_id"))
                        .select(key, *[F.col(f"_row.{v}").alias(v) for v in values],
                                "created_batch_id", "updated_batch_id"))
    untouched = base.join(written, key, "left_anti")
    return untouched.unionByName(merged), writes


def scd2_merge(versions: DataFrame, incoming: DataFrame, key: str, tracked: Sequence[str],
               carried: Sequence[str], batch: str = "batch_id",
               as_of: str = "as_of",
               keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Type 2 history.

    ``versions``: key, version, tracked, carried, valid_from, valid_to,
    is_current, batch (the batch that opened the version).
    ``incoming``: key, batch, as_of, tracked, carried; one row per key and batch.
    A change of any ``tracked`` value (compared exactly) closes the current
    version at the batch's ``as_of`` and opens the next; ``carried`` values
    ride along without being compared. Intervals are half open.

    Returns (versions, outcomes) where outcomes lists key, batch and one of
    'inserted', 'updated', 'skipped' for every incoming row considered. Both
    are worked out from the compared rows, which ``keep`` may write and read back.
    """
    cols = list(tracked) + list(carried)
    current = versions.filter("is_current")
    since = current.select(key, F.col(batch).alias("_since"), F.col("version").alias("_base"))
    fresh = (incoming.join(since, key, "left")
                     .filter(F.col("_since").isNull() | (F.col(batch) > F.col("_since")))
                     .select(key, batch, as_of, *cols, F.lit(0).alias("_stored"),
                             F.coalesce("_base", F.lit(0)).alias("_base")))
    stored = (current.join(fresh.select(key).distinct(), key, "left_semi")
                     .select(key, batch, F.col("valid_from").alias(as_of), *cols,
                             F.lit(1).alias("_stored"), F.col("version").alias("_base")))
    seq = mark_changes(stored.unionByName(fresh), key, [F.col(c) for c in tracked], batch)
    seq = keep(seq.filter(F.col("_stored") == 0).withColumn("_first", F.col("_prev").isNull()).drop("_cmp", "_prev", "_stored"))
    outcomes = seq.select(key, batch, F.when(~F.col("_changed"), "skipped")
                          .when(F.col("_first"), "inserted").otherwise("updated").alias("outcome"))
    opened = seq.filter("_changed")
    order = Window.partitionBy(key).orderBy(batch)
    new_versions = (opened.withColumn("version", (F.col("_base") + F.row_number().over(order)).cast("int"))
                          .withColumn("_next", F.lead(as_of).over(order))
                          .select(key, "version", *cols,
                                  F.col(as_of).alias("valid_from"),
                                  F.coalesce("_next", F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
                                  F.col("_next").isNull().alias("is_current"),
                                  batch))
    first_close = opened.groupBy(key).agg(F.min(as_of).alias("_closed_at"))
    kept = (versions.join(first_close, key, "left")
                    .withColumn("valid_to", F.when(F.col("is_current") & F.col("_closed_at").isNotNull(),
                                                   F.col("_closed_at")).otherwise(F.col("valid_to")))
                    .withColumn("is_current", F.col("is_current") & F.col("_closed_at").isNull())
                    .drop("_closed_at"))
    return kept.unionByName(new_versions.select(*kept.columns)), outcomes
