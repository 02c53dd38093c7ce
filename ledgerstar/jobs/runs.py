"""Whole-run jobs: refresh with one batch, replay a batch, the nightly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.jobs.ingest import api_lines
from ledgerstar.jobs.workspace import workspace
from ledgerstar.plans import dimensions as dims
from ledgerstar.plans import api as api_plan
from ledgerstar.plans import nightly
from ledgerstar.plans.audit import nightly_audit
from ledgerstar.plans.batches import completed_runs
from ledgerstar.plans.ingest import ENTITIES, of_completed
from ledgerstar.plans.materialize import write_table
from ledgerstar.plans.nightly import SnapshotStore
from ledgerstar.plans.normalized import normalize
from ledgerstar.plans.warehouse import BatchInput, WarehouseStore, apply_and_commit, compare_states


def _dim_status_row(spark: SparkSession) -> DataFrame:
    n = len(dims.dim_status(spark).collect())
    return spark.createDataFrame([("dim_status", n, n, 0)],
                                 "table_name string, rows_after_once bigint, rows_after_replay bigint, changed_rows bigint")


def batch_replay_idempotence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every completed batch, then every completed batch again (as after a
    crash before the runs were recorded), and compare each warehouse table."""
    ws = workspace(spark, source_dir)
    once = ws.state
    replayed, _ = apply_and_commit(once, ws.batch_input(), ws.fresh("replay"))
    diff = compare_states(once, replayed).select(
        "table_name", F.col("rows_before").alias("rows_after_once"),
        F.col("rows_after").alias("rows_after_replay"), "changed_rows")
    return _dim_status_row(spark).unionByName(diff)


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the latest completed batch to a stored warehouse holding every
    earlier batch, and report per table the rows before and after and the keys
    it added or changed. The store keeps both runs as partitions; the result
    equals loading every batch at once."""
    ws = workspace(spark, source_dir)
    earlier, latest = ws.split_input()
    store = WarehouseStore(spark, ws.fresh("refresh-store"))
    before = store.apply(earlier)
    # Written on its own, so that joins of stored tables with the batch are planned for its true size.
    folder = ws.fresh("latest-batch")
    after = store.apply(BatchInput(*(write_table(getattr(latest, e), f"{folder}/{e}") for e in ENTITIES), runs=latest.runs))
    return compare_states(before, after, store.added())


def nightly_warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the latest completed batch end to end against a recorded snapshot
    of every earlier batch; return the run's audit rows (step, entity, rows)."""
    _, audit = latest_nightly(spark, source_dir)
    return audit


def nightly_warehouse_run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every nightly run did: rows per batch, step and entity or table."""
    ws = workspace(spark, source_dir)
    lines = ws.ingest.ingest_report().select("batch_id", "entity", "valid").unionByName(api_lines(ws))
    staged = {e: ws.staged(e) for e in ENTITIES}
    responses = of_completed(ws.landing.api_responses(), ws.landing.runs())
    records = api_plan.api_records(responses)
    comments = api_plan.comment_loads(responses, api_plan.staged_comments(records, api_plan.posts_latest(records)))
    model = normalize(*staged.values(), keep=nightly.writer(ws.fresh("audited-model")))
    return nightly_audit(lines, staged, comments, model, ws.state, completed_runs(ws.landing.runs()))


def latest_nightly(spark: SparkSession, source_dir: str) -> tuple["nightly.Snapshot", DataFrame]:
    """Record a snapshot of every batch but the latest, then run the latest
    batch as a nightly run; returns the recorded snapshot after it and the audit."""
    ws = workspace(spark, source_dir)
    last = ws.last_batch()
    earlier, _ = ws.split_input()
    store = SnapshotStore(spark, ws.fresh("nightly"))
    star = WarehouseStore(spark, ws.fresh("nightly-warehouse"))
    as_of = earlier.runs.agg(F.max("started_at")).first()[0]

    def staged(entity: str) -> DataFrame:
        lines = getattr(earlier, entity)
        recent = nightly.with_audit(lines, entity, 0, typed=True, batches=nightly.retained_batches(lines, as_of))
        return nightly.retain(recent, earlier.runs.select("batch_id"), as_of)

    staging = {e: staged(e) for e in ENTITIES}
    responses = of_completed(ws.landing.api_responses(), ws.landing.runs())
    records = api_plan.api_records(responses.filter(F.col("batch_id") < F.lit(last)))
    comments = api_plan.staged_comments(records, api_plan.posts_latest(records)).drop("has_post")
    model = normalize(earlier.customers, earlier.products, earlier.orders, earlier.order_lines,
                      keep=nightly.writer(ws.fresh("nightly-bootstrap")))
    store.record(nightly.Snapshot(staging, comments, model, star.apply(earlier),
                                  earlier.runs.select("batch_id")), with_warehouse=False)
    return store.run(ws.landing, last, warehouse=star)
