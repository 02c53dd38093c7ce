"""Invariants of the warehouse: partition count independence, reconciliation, key rules."""

from ledgerstar.jobs import kpis
from ledgerstar.jobs.workspace import workspace
from ledgerstar.plans.warehouse import WarehouseState, apply_batches, compare_states


def test_results_do_not_depend_on_the_partition_count(spark, sf001):
    ws = workspace(spark, sf001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again, _ = apply_batches(WarehouseState.empty(spark), ws.batch_input())
        diff = compare_states(ws.state, again).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert all(r["changed_rows"] == 0 for r in diff), diff


def test_revenue_agrees_across_figures(spark, sf001):
    total = kpis.kpi_summary(spark, sf001).first()["revenue"]
    for job in (kpis.kpi_monthly, kpis.kpi_quarterly, kpis.kpi_day_type, kpis.kpi_daily_trend):
        assert sum(r["revenue"] for r in job(spark, sf001).collect()) == total
