"""Analytics jobs over the warehouse and the staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.jobs.workspace import workspace
from ledgerstar.plans import analytics, risk
from ledgerstar.plans.batches import completed_runs
from ledgerstar.plans.materialize import write_dealt


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++)."""
    return analytics.approx_monthly_customers(workspace(spark, source_dir).state.fact_sales)


def approx_line_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line totals per category."""
    return analytics.approx_line_total_quantiles(workspace(spark, source_dir).state.fact_sales)


def customer_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that share an email or phone, directly or through a chain."""
    return analytics.customer_duplicate_groups(workspace(spark, source_dir).staged("customers"))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    return analytics.customer_rfm(workspace(spark, source_dir).state.fact_sales)


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase cohort active in later months."""
    return analytics.monthly_cohort_retention(workspace(spark, source_dir).state.fact_sales)


def product_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought in the same orders, with support and confidence."""
    ws = workspace(spark, source_dir)
    return analytics.product_pair_counts(ws.state.fact_sales, keep=lambda baskets: write_dealt(
        baskets, ws.fresh("baskets"), "order_id", ws.ingest.buckets))


def order_fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from an order's first delivery to shipping and to delivery."""
    ws = workspace(spark, source_dir)
    return analytics.order_fulfilment_times(ws.staged("orders"), completed_runs(ws.landing.runs()))


def price_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every list-price change of a product across deliveries."""
    return analytics.price_change_history(workspace(spark, source_dir).staged("products"))


def cancellation_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders scored by their modelled chance of cancellation."""
    state = workspace(spark, source_dir).state
    return risk.cancellation_risk_scores(state.fact_orders, state.fact_order_lines, state.order_status_log)
