"""Daily revenue maintained as runs complete.

The stream reads the run log; each micro-batch applies its newly completed
batches to the last committed warehouse (reading those batches' staged lines
with a pushed-down batch filter and writing them once), commits the new state, and the daily figures
are read from the committed sales fact. Applying a batch twice changes
nothing, so a micro-batch replayed after a failure never counts a line twice.
Batches are applied in order: a completed batch waits until the stream has
brought every earlier completed run of the log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.plans import kpis
from ledgerstar.plans.batches import COMPLETED, completed_runs
from ledgerstar.plans.ingest import Ingest, write_staged
from ledgerstar.plans.warehouse import BatchInput, WarehouseStore
from ledgerstar.sources.landing import Landing
from ledgerstar.streaming.sources import stream_table


def run_daily_revenue(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str) -> None:
    ingest = Ingest(Landing(spark, source_dir))
    store = WarehouseStore(spark, store_root)
    runs = stream_table(spark, source_dir, "load_runs").filter(F.col("status") == COMPLETED).select("batch_id")

    seen, done = f"{store_root}/_input/seen", f"{store_root}/_input/applied"
    spark.createDataFrame([], "batch_id long").write.mode("append").parquet(done)

    def apply_completed(df: DataFrame, epoch: int) -> None:
        df.select("batch_id").write.mode("append").parquet(seen)
        arrived = {r["batch_id"] for r in spark.read.schema("batch_id long").parquet(seen).distinct().collect()}
        applied = {r["batch_id"] for r in spark.read.schema("batch_id long").parquet(done).distinct().collect()}
        # The run log has one row per run.
        logged = sorted(r["batch_id"] for r in completed_runs(ingest.runs).select("batch_id").collect())
        missing = next((b for b in logged if b not in arrived), None)
        batch_ids = sorted(b for b in arrived - applied if missing is None or b < missing)
        if not batch_ids:
            return
        given = BatchInput.from_ingest(ingest, batch_ids)
        work = f"{store_root}/_input/epoch-{epoch}-{uuid.uuid4().hex[:8]}"
        staged = [write_staged(name, df, f"{work}/{name}", ingest.buckets) for name, df in
                  (("customers", given.customers), ("products", given.products), ("orders", given.orders),
                   ("order_lines", given.order_lines))]
        store.apply(BatchInput(*staged, runs=given.runs, buckets=given.buckets))
        spark.createDataFrame([(b,) for b in batch_ids], "batch_id long").write.mode("append").parquet(done)

    query = (runs.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(apply_completed).trigger(availableNow=True).start())
    query.awaitTermination()


def daily_revenue(spark: SparkSession, store_root: str) -> DataFrame:
    state = WarehouseStore(spark, store_root).latest_or_empty()
    return kpis.kpi_daily_trend(state.fact_sales)
