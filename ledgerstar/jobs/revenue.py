"""Jobs that follow money and orders through the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.jobs.normalized import PARENTS, model
from ledgerstar.jobs.workspace import workspace
from ledgerstar.plans import revenue
from ledgerstar.plans.batches import completed_runs


def order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's total in the deliveries, the operational model, the facts and the invoices."""
    ws = workspace(spark, source_dir)
    amounts = {
        "delivered": (ws.staged("order_lines"), "total_price"),
        "operational": (model(spark, source_dir, PARENTS).order_lines, "total_price"),
        "sales": (ws.state.fact_sales, "total_price"),
        "order_lines": (ws.state.fact_order_lines, "total_price"),
        "order_header": (ws.state.fact_orders, "total"),
        "invoiced": (ws.state.fact_invoices, "amount"),
    }
    return revenue.order_reconciliation(
        {name: rows.select("order_id", F.col(column).alias("amount")) for name, (rows, column) in amounts.items()})


def sales_fact_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines the sales fact refused that late headers, customers and products now complete."""
    ws = workspace(spark, source_dir)
    state = ws.state
    return revenue.recovered_sales(ws.built().report.sales_classified, state.fact_sales, state.fact_orders,
                                   state.dim_customer, state.dim_product, state.dim_category)


def sales_by_country_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales by the customers' country at the time, beside their present one."""
    state = workspace(spark, source_dir).state
    return revenue.sales_by_country(state.fact_sales, state.dim_customer_history)


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's revenue grew run by run, and how much came after the month had closed."""
    ws = workspace(spark, source_dir)
    return revenue.revenue_restatements(ws.state.fact_sales, completed_runs(ws.landing.runs()))


def off_list_price_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales charged above or below the list price in force when they were loaded."""
    state = workspace(spark, source_dir).state
    return revenue.off_list_price_sales(state.fact_sales, state.product_changes)


def nightly_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders waiting in each status after every nightly run."""
    ws = workspace(spark, source_dir)
    return revenue.order_backlog(ws.state.fact_orders, ws.state.order_status_log, completed_runs(ws.landing.runs()))
