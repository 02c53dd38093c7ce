"""Run attempts: which batch of each run date completed, and what each batch saw.

A failed or stopped attempt reads some of the day's files before dying; the
completed retry reads them all again. Only completed batches are ever loaded.
The runs table does not grow with the data (one row per attempt), so it is
safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPLETED = "completed"
FAILED_OR_STOPPED = ["failed", "stopped"]


def completed_runs(runs: DataFrame) -> DataFrame:
    """batch_id, run_date, started_at (the batch's as-of time), finished_at."""
    return (runs.filter(F.col("status") == COMPLETED)
                .select("batch_id", "run_date", "started_at", "finished_at"))


def completed_batches(runs: DataFrame) -> DataFrame:
    """Per run date with a completed attempt: that batch, the failed or stopped
    attempts before it, and the completed attempt's duration in whole seconds."""
    done = F.col("status") == COMPLETED
    # Zoneless times: the difference is taken without any session time zone.
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at"))
    return (runs.groupBy("run_date")
                .agg(F.max(F.when(done, F.col("batch_id"))).alias("batch_id"),
                     F.count(F.when(F.col("status").isin(*FAILED_OR_STOPPED), 1)).cast("int").alias("failed_attempts"),
                     F.count(F.when(F.col("status") == "stopped", 1)).cast("int").alias("stopped_attempts"),
                     F.max(F.when(done, F.floor(seconds / 1_000_000))).cast("bigint").alias("run_seconds"))
                .filter(F.col("batch_id").isNotNull())
                .select("run_date", "batch_id", "failed_attempts", "stopped_attempts", "run_seconds"))


COMPLETED_BATCHES_SQL = """
SELECT run_date,
       max(CASE WHEN status = 'completed' THEN batch_id END) AS batch_id,
       CAST(count(CASE WHEN status IN ('failed', 'stopped') THEN 1 END) AS INTEGER) AS failed_attempts,
       CAST(count(CASE WHEN status = 'stopped' THEN 1 END) AS INTEGER) AS stopped_attempts,
       CAST(max(CASE WHEN status = 'completed'
                THEN floor((epoch_us(finished_at) - epoch_us(started_at)) / 1000000) END) AS BIGINT) AS run_seconds
FROM load_runs
GROUP BY run_date
HAVING max(CASE WHEN status = 'completed' THEN batch_id END) IS NOT NULL
"""
