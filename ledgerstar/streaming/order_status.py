"""Latest status per order while order deliveries stream in.

The stream keeps each order's lines as keyed state, in the state store that its
checkpoint names. A micro-batch updates only the orders it brings lines for, and appends
their new status to a table, where the newest row of an order counts. Lines are put in
arrival order within the state, so a late or replayed line never overrides a later one.

Lines of failed or stopped runs don't count. Those of a run that isn't recorded yet are
kept beside the status, and taken in when the status is read after the run has completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.status import status_id
from ledgerstar.plans.batches import COMPLETED
from ledgerstar.plans.ingest import staged_lines, validate_lines
from ledgerstar.sources.landing import ENTITY_TABLES, LINEAGE_COLUMNS, PAYLOAD_COLUMNS, Landing
from ledgerstar.streaming.sources import stream_table

LINE = "struct<batch_id: bigint, file_name: string, line_no: int, status_id: int>"
STATUS = f"order_id bigint, status_id int, status_batch_id bigint, changes bigint, waiting array<{LINE}>, version bigint"


def order_status(orders: DataFrame) -> DataFrame:
    """Latest status of every order among staged order lines, copies removed."""
    seq = orders.select("order_id", "batch_id", "file_name", "line_no", status_id("status").alias("status_id"))
    w = Window.partitionBy("order_id").orderBy("batch_id", "file_name", "line_no")
    moved = seq.withColumn("_chg", (F.lag("status_id").over(w) != F.col("status_id")).cast("int"))
    return (moved.groupBy("order_id")
                 .agg(F.max_by(F.struct("status_id", F.col("batch_id").alias("status_batch_id")),
                               F.struct("batch_id", "file_name", "line_no")).alias("_v"),
                      F.coalesce(F.sum("_chg"), F.lit(0)).cast("bigint").alias("changes"))
                 .select("order_id", "_v.status_id", "_v.status_batch_id", "changes"))


def _judged(kept: DataFrame, runs: DataFrame) -> DataFrame:
    """``kept``: order_id and its lines. The status that lines of completed runs give, null without one, and
    all lines again if some belong to a run that isn't recorded yet."""
    lines = (kept.select("order_id", F.explode("lines").alias("line"))
                 .join(F.broadcast(runs.select(F.col("batch_id").alias("_batch"), F.col("status").alias("_run"))),
                       F.col("line.batch_id") == F.col("_batch"), "left"))
    found = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("_run") == COMPLETED, F.col("line")))).alias("done"),
        F.when(F.count_if(F.col("_run").isNull()) > 0, F.collect_list("line")).alias("waiting"))
    moves = F.expr("size(filter(done, (x, i) -> i > 0 and x.status_id <> get(done, i - 1).status_id))")
    last = F.try_element_at("done", F.lit(-1))
    return found.select("order_id", last["status_id"].alias("status_id"), last["batch_id"].alias("status_batch_id"),
                        moves.cast("bigint").alias("changes"), "waiting")


def run_order_status(spark: SparkSession, source_dir: str, output: str, checkpoint: str) -> None:
    """Take in every order line available now, then stop; rerunning resumes from the checkpoint."""
    rows = stream_table(spark, source_dir, ENTITY_TABLES["orders"]).select(*LINEAGE_COLUMNS, *PAYLOAD_COLUMNS["orders"])
    lines = staged_lines(validate_lines(rows, "orders").filter("valid"), "orders")
    # Equal lines are copies, so a set takes each once.
    line = F.struct("batch_id", "file_name", "line_no", status_id("status").alias("status_id"))
    kept = lines.groupBy("order_id").agg(F.collect_set(line).alias("lines"))

    def store(updated: DataFrame, number: int) -> None:
        runs = Landing(spark, source_dir).runs()
        _judged(updated, runs).withColumn("version", F.lit(number).cast("bigint")).write.mode("append").parquet(output)

    query = (kept.writeStream.outputMode("update").foreachBatch(store)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_status(spark: SparkSession, source_dir: str, output: str) -> DataFrame:
    """Status of every order as of now; only orders that waited for a run are judged again."""
    columns = ["status_id", "status_batch_id", "changes", "waiting"]
    stored = (spark.read.schema(STATUS).parquet(output).groupBy("order_id")
                   .agg(F.max_by(F.struct(*columns), "version").alias("_v")).select("order_id", "_v.*"))
    waited = stored.filter("waiting is not null").select("order_id", F.col("waiting").alias("lines"))
    every = stored.filter("waiting is null").unionByName(_judged(waited, Landing(spark, source_dir).runs()))
    return every.filter("status_id is not null").drop("waiting")
