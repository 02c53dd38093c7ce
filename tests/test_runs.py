"""Incremental runs agree with a load from scratch; replays change nothing."""

import pytest
from pyspark.sql import functions as F

from ledgerstar.jobs import runs
from ledgerstar.jobs.workspace import workspace
from ledgerstar.plans.warehouse import BatchInput, TABLE_KEYS, WarehouseState, apply_batches, compare_states
from ledgerstar.streaming import streams_sql
from tests.oracle import assert_same_rows


def _part(full: BatchInput, keep) -> BatchInput:
    return BatchInput(*(df.filter(keep(F.col("batch_id"))) for df in
                        (full.customers, full.products, full.orders, full.order_lines, full.runs)))


def test_loading_in_three_steps_equals_loading_at_once(spark, sf001, tmp_path):
    ws = workspace(spark, sf001)
    full = ws.batch_input()
    cuts = [2024030000, 2025090000]
    state = WarehouseState.empty(spark)
    lo = 0
    for i, hi in enumerate(cuts + [10 ** 12]):
        state, _ = apply_batches(state, _part(full, lambda b, lo=lo, hi=hi: (b >= lo) & (b < hi)))
        state = state.write(str(tmp_path / f"step{i}"))
        lo = hi
    diff = compare_states(ws.state, state).collect()
    assert all(r["changed_rows"] == 0 for r in diff), diff
    assert {r["table_name"] for r in diff} == set(TABLE_KEYS)
    for name in ("order_status_log", "history_marks"):
        a, b = getattr(ws.state, name), getattr(state, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replaying_a_single_old_batch_changes_nothing(spark, sf001, tmp_path):
    ws = workspace(spark, sf001)
    full = ws.batch_input()
    old = full.runs.agg(F.min("batch_id")).first()[0] + 500
    again, _ = apply_batches(ws.state, _part(full, lambda b: b == F.lit(old)))
    again = again.write(str(tmp_path / "again"))
    assert all(r["changed_rows"] == 0 for r in compare_states(ws.state, again).collect())


def test_batch_replay_idempotence_report(spark, sf001):
    assert_same_rows(runs.batch_replay_idempotence(spark, sf001), sf001,
                     streams_sql.BATCH_REPLAY_IDEMPOTENCE_SQL)


def test_refresh_with_last_batch_only_adds(spark, sf001):
    rows = runs.warehouse_refresh(spark, sf001).collect()
    full = workspace(spark, sf001).state
    for r in rows:
        assert r["rows_after"] >= r["rows_before"]
        assert r["rows_after"] == getattr(full, r["table_name"]).count()


def test_nightly_run_ends_where_the_full_load_ends(spark, sf001):
    from ledgerstar.jobs.normalized import model
    snapshot, audit = runs.latest_nightly(spark, sf001)
    ws = workspace(spark, sf001)
    assert all(r["changed_rows"] == 0 for r in compare_states(ws.state, snapshot.warehouse).collect())
    full = model(spark, sf001)
    for name in ("categories", "customers", "products", "orders", "order_lines"):
        a = getattr(full, name)
        b = getattr(snapshot.normalized, name).select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    steps = {(r["step"], r["entity"]): r["rows"] for r in audit.collect()}
    for e in ("customers", "products", "orders", "order_lines"):
        assert steps[("read", e)] == steps[("valid", e)] + steps[("quarantined", e)]


def test_refresh_gives_the_same_rows_when_called_again(spark, sf0001):
    first, again = (sorted(map(tuple, runs.warehouse_refresh(spark, sf0001).collect()), key=str) for _ in range(2))
    assert first == again
