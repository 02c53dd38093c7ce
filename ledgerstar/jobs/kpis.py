"""Dashboard jobs over the sales fact (no filters; the plans take year and category)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.jobs.workspace import workspace
from ledgerstar.plans import dimensions as dims
from ledgerstar.plans import kpis
from ledgerstar.plans.batches import completed_runs
from ledgerstar.plans.dashboard import DashboardStore, filter_choices


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return workspace(spark, source_dir).state.fact_sales


def kpi_summary(spark: SparkSession, source_dir: str, year: int | None = None,
                category: str | None = None) -> DataFrame:
    """Headline figures: lines, customers, products, revenue, average line, units."""
    return kpis.kpi_summary(_sales(spark, source_dir), year, category)


def kpi_monthly(spark: SparkSession, source_dir: str, year: int | None = None,
                category: str | None = None) -> DataFrame:
    """Monthly lines, revenue, average line total and units."""
    return kpis.kpi_monthly(_sales(spark, source_dir), year, category)


def kpi_monthly_filtered(spark: SparkSession, source_dir: str, year: str | None = None,
                         category: str | None = None) -> DataFrame:
    """Monthly sales for every choice of the dashboard's year and category filters."""
    return kpis.kpi_monthly_filtered(_sales(spark, source_dir), year, category)


def kpi_category(spark: SparkSession, source_dir: str, year: int | None = None,
                 category: str | None = None) -> DataFrame:
    """Sales by category, largest revenue first."""
    return kpis.kpi_category(_sales(spark, source_dir), year, category)


def kpi_top_customers(spark: SparkSession, source_dir: str, year: int | None = None,
                      category: str | None = None) -> DataFrame:
    """Ten best customer groups by revenue."""
    ws = workspace(spark, source_dir)
    return kpis.kpi_top_customers(ws.state.fact_sales, ws.state.dim_customer, year, category)


def kpi_quarterly(spark: SparkSession, source_dir: str, year: int | None = None,
                  category: str | None = None) -> DataFrame:
    """Quarterly lines, revenue and units."""
    return kpis.kpi_quarterly(_sales(spark, source_dir), year, category)


def kpi_top_products(spark: SparkSession, source_dir: str, year: int | None = None,
                     category: str | None = None) -> DataFrame:
    """Ten best-selling product groups by units."""
    ws = workspace(spark, source_dir)
    return kpis.kpi_top_products(ws.state.fact_sales, ws.state.dim_product, year, category)


def kpi_top_products_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-selling products by units, grouped with their list price."""
    ws = workspace(spark, source_dir)
    return kpis.kpi_top_products_list_price(ws.state.fact_sales, ws.state.dim_product)


def kpi_day_type(spark: SparkSession, source_dir: str, year: int | None = None,
                 category: str | None = None) -> DataFrame:
    """Weekend against working-day sales."""
    return kpis.kpi_day_type(_sales(spark, source_dir), year, category)


def kpi_daily_trend(spark: SparkSession, source_dir: str, year: int | None = None,
                    category: str | None = None) -> DataFrame:
    """Daily revenue and line count."""
    return kpis.kpi_daily_trend(_sales(spark, source_dir), year, category)


def kpi_revenue_share(spark: SparkSession, source_dir: str, year: int | None = None,
                      category: str | None = None) -> DataFrame:
    """Share of revenue per category and per day type."""
    return kpis.kpi_revenue_share(_sales(spark, source_dir), year, category)


def filter_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard filter choices: calendar years and category names."""
    ws = workspace(spark, source_dir)
    return kpis.filter_domains(dims.dim_date(spark), ws.state.dim_category)


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and their total per current status."""
    ws = workspace(spark, source_dir)
    return kpis.order_status_summary(ws.state.fact_orders, dims.dim_status(spark))


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every panel for every choice of the filters, from stored sums: those of the earlier
    batches, brought up to date with the latest batch's sales alone."""
    ws = workspace(spark, source_dir)
    runs, last = completed_runs(ws.landing.runs()), ws.last_batch()
    store = DashboardStore(spark, ws.fresh("dashboard"))
    for span in (F.col("batch_id") < F.lit(last), F.col("batch_id") == F.lit(last)):
        store.add(ws.state.fact_sales.filter(span), runs.filter(span))
    return store.refresh(ws.state.dim_customer, ws.state.dim_product,
                         filter_choices(kpis.filter_domains(dims.dim_date(spark), ws.state.dim_category)))
