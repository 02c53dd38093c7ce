"""Streaming jobs: each runs its stream over everything available, then
returns the result the stream left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.session import run_folder, use_plan_settings
from ledgerstar.streaming import daily_revenue, order_lines, order_status


def order_lines_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines validated as a file stream; the valid lines it staged."""
    use_plan_settings(spark)
    folder = run_folder(spark, "order_lines_stream")
    order_lines.run_line_ingest(spark, source_dir, "order_lines", f"{folder}/out", f"{folder}/checkpoint")
    return order_lines.staged_from_stream(spark, source_dir, "order_lines", f"{folder}/out").select(
        "batch_id", "file_name", "line_no", "order_id", "product_id", "quantity", "total_price")


def order_status_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest status per order, kept as state while order lines stream in."""
    use_plan_settings(spark)
    folder = run_folder(spark, "order_status_stream")
    order_status.run_order_status(spark, source_dir, f"{folder}/statuses", f"{folder}/checkpoint")
    return order_status.current_status(spark, source_dir, f"{folder}/statuses")


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue of a warehouse fed by the stream of completed runs."""
    use_plan_settings(spark)
    folder = run_folder(spark, "daily_revenue_stream")
    daily_revenue.run_daily_revenue(spark, source_dir, f"{folder}/store", f"{folder}/checkpoint")
    return daily_revenue.daily_revenue(spark, f"{folder}/store")
