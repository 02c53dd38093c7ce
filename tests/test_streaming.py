"""Streaming jobs end where the batch jobs end, also across a restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerstar.jobs import kpis, streams
from ledgerstar.jobs.workspace import workspace
from ledgerstar.plans.batches import completed_runs
from ledgerstar.streaming import order_lines, order_status
from tests.oracle import spark_rows


def _same(a, b):
    assert sorted(spark_rows(a), key=str) == sorted(spark_rows(b), key=str)


def test_order_lines_stream_matches_batch_ingest(spark, sf001):
    got = streams.order_lines_stream_ingest(spark, sf001)
    want = workspace(spark, sf001).staged("order_lines").select(*got.columns)
    _same(got, want)


def test_order_lines_stream_resumes_without_loss_or_repeats(spark, sf001):
    """Split the landing table into files; stream the first half, stop, add the
    rest (with every line's copy in a later file) and resume."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    os.makedirs(os.path.join(src, "order_line_rows.parquet"))
    table = spark.read.parquet(os.path.join(sf001, "order_line_rows.parquet"))
    spark.read.parquet(os.path.join(sf001, "load_runs.parquet")).write.parquet(os.path.join(src, "load_runs.parquet"))
    early = table.filter(F.col("batch_id") < 2025000000)
    late = table.filter(F.col("batch_id") >= 2025000000)
    early.coalesce(1).write.mode("append").parquet(os.path.join(src, "order_line_rows.parquet"))
    work = tempfile.mkdtemp(prefix="stream-run-")
    out, cp = os.path.join(work, "out"), os.path.join(work, "cp")
    order_lines.run_line_ingest(spark, src, "order_lines", out, cp)
    late.coalesce(1).write.mode("append").parquet(os.path.join(src, "order_line_rows.parquet"))
    early.filter(F.col("batch_id") > 2024120000).coalesce(1).write.mode("append").parquet(
        os.path.join(src, "order_line_rows.parquet"))
    order_lines.run_line_ingest(spark, src, "order_lines", out, cp)
    got = order_lines.staged_from_stream(spark, src, "order_lines", out)
    want = workspace(spark, sf001).staged("order_lines").select(*got.columns)
    _same(got, want)


def test_order_status_stream_matches_batch_sequence(spark, sf001):
    got = streams.order_status_stream(spark, sf001)
    want = order_status.order_status(workspace(spark, sf001).staged("orders"))
    _same(got, want.select(*got.columns))


def test_order_status_resumes_with_late_replayed_and_early_lines(spark, tmp_path):
    # made-up deliveries of two orders
    def deliver(name, *lines):
        rows = [(b, f, n, dt.datetime(2024, 1, 1), o, "7", "2024-01-01", s) for b, f, n, o, s in lines]
        spark.createDataFrame(rows, "batch_id long, file_name string, line_no int, extracted_at timestamp_ntz, order_id string, "
                              "customer_id string, order_date string, status string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/order_rows.parquet")
        order_status.run_order_status(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        return {tuple(r) for r in order_status.current_status(spark, str(tmp_path), f"{tmp_path}/out").collect()}

    def record(*runs):
        spark.createDataFrame(runs, "batch_id long, status string").write.mode("append").parquet(f"{tmp_path}/load_runs.parquet")

    record((1, "completed"), (2, "failed"), (3, "completed"))
    first = (3, "a", 2, "10", "Shipped")
    assert deliver("a", first, first, (1, "a", 2, "11", "Pending"), (2, "a", 2, "11", "Cancelled")) == {(10, 2 + 1, 3, 0), (11, 2, 1, 0)}
    # A late line, a replayed one, and one of a run that is still going on.
    assert deliver("b", (1, "b", 5, "10", "Pending"), first, (4, "c", 2, "11", "Delivered")) == {(10, 3, 3, 1), (11, 2, 1, 0)}
    versions = spark.read.parquet(f"{tmp_path}/out").groupBy("order_id").count().collect()
    assert {tuple(r) for r in versions} == {(10, 2), (11, 2)}
    record((4, "completed"))
    # Only the new order is stored again.
    assert deliver("c", (4, "c", 3, "12", "odd")) == {(10, 3, 3, 1), (11, 4, 4, 1), (12, 1, 4, 0)}
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_streaming_daily_revenue_equals_daily_trend(spark, sf001):
    got = streams.streaming_daily_revenue(spark, sf001)
    _same(got, kpis.kpi_daily_trend(spark, sf001))


def test_completed_runs_are_the_only_batches_streamed(spark, sf001):
    got = streams.order_lines_stream_ingest(spark, sf001).select("batch_id").distinct()
    done = completed_runs(workspace(spark, sf001).landing.runs()).select("batch_id")
    assert got.join(done, "batch_id", "left_anti").count() == 0


def _in_files(spark, source_dir, target, n=4):
    """The landing tables with their rows dealt over several files, in no order."""
    for name in ("load_runs", "customer_rows", "product_rows", "order_rows", "order_line_rows", "api_responses"):
        spark.read.parquet(f"{source_dir}/{name}.parquet").repartition(n, F.rand(3)).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_streams_over_shuffled_files_equal_the_batch_result(spark, sf0001, tmp_path):
    src = _in_files(spark, sf0001, tmp_path)
    got = streams.order_lines_stream_ingest(spark, src)
    _same(got, workspace(spark, sf0001).staged("order_lines").select(*got.columns))
    got = streams.order_status_stream(spark, src)
    _same(got, order_status.order_status(workspace(spark, sf0001).staged("orders")).select(*got.columns))
    _same(streams.streaming_daily_revenue(spark, src), kpis.kpi_daily_trend(spark, sf0001))


def test_small_files_are_read_in_one_micro_batch(spark, sf0001, tmp_path):
    src = _in_files(spark, sf0001, tmp_path / "landing", n=3)
    order_lines.run_line_ingest(spark, src, "order_lines", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert [f for f in os.listdir(tmp_path / "checkpoint" / "commits") if not f.startswith(".")] == ["0"]


def test_streams_set_what_their_plans_rely_on(spark, sf0001):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    streams.order_lines_stream_ingest(spark, sf0001)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
