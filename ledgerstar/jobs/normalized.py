"""Operational-model jobs: first valid delivery wins, nothing is updated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.jobs.workspace import workspace
from ledgerstar.plans.ingest import ENTITY_KEYS
from ledgerstar.plans.materialize import write_dealt, write_table
from ledgerstar.plans.normalized import PUBLISHED_COLUMNS, Normalized, normalize


PARENTS = ("categories", "customers", "products", "orders")


def model(spark: SparkSession, source_dir: str, stored: tuple[str, ...] = ()) -> Normalized:
    """The operational model. Tables named in ``stored`` are written first, so that those that
    refer to them read them instead of working them out again."""
    ws = workspace(spark, source_dir)
    folder = ws.fresh("model")

    def keep(name: str, df: DataFrame) -> DataFrame:
        if name not in stored:
            return df
        if name in ENTITY_KEYS:
            return write_dealt(df, f"{folder}/{name}", ENTITY_KEYS[name], ws.ingest.buckets)
        return write_table(df, f"{folder}/{name}")

    return normalize(ws.staged("customers"), ws.staged("products"), ws.staged("orders"), ws.staged("order_lines"), keep=keep)


def normalized_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """One id per category name (case ignored), first spelling kept."""
    return model(spark, source_dir).categories.select(*PUBLISHED_COLUMNS["categories"])


def normalized_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers as first delivered."""
    return model(spark, source_dir).customers.select(*PUBLISHED_COLUMNS["customers"])


def normalized_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products as first acceptably delivered, with their category name."""
    return model(spark, source_dir).products.select(*PUBLISHED_COLUMNS["products"])


def normalized_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose date converts and whose customer exists, as first delivered."""
    return model(spark, source_dir).orders.select(*PUBLISHED_COLUMNS["orders"])


def normalized_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """(order, product) lines whose order and product exist, as first delivered."""
    return model(spark, source_dir, PARENTS).order_lines.select(*PUBLISHED_COLUMNS["order_lines"])


def constraint_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid line the operational load refused, with the constraint it broke."""
    return model(spark, source_dir, PARENTS).rejects
