"""Dimension loads: calendar, status, category, customer (type 1 and type 2), product.

Each ``apply_*`` takes the dimension as stored plus the staged valid lines of
the batches being applied, and returns the dimension after those batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.dates import day_name, is_weekend, month_name, week_of_year, zoneless
from ledgerstar.functions.status import STATUS_NAMES
from ledgerstar.functions.text import (clean_contact, clean_upper, full_name, trim_spaces)
from ledgerstar.operators.keys import assign_new_keys
from ledgerstar.operators.ordering import latest_per_key
from ledgerstar.operators.scd import scd1_merge, scd2_merge
from ledgerstar.sources.landing import ARRIVAL_ORDER

# Business calendar bounds of the date dimension.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)
NO_CATEGORY = "SIN CATEGORÍA"
UNKNOWN_PLACE = "DESCONOCIDO"
NO_CONTACT = "N/A"
DEFAULT_SEGMENT = "GENERAL"
ACTIVE_PRODUCT = "ACTIVO"


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day of the business calendar with its calendar attributes."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("date"))
                 .select(F.date_format("date", "yyyyMMdd").cast("bigint").alias("date_key"), "date",
                         F.year("date").alias("year"), F.month("date").alias("month"),
                         month_name("date").alias("month_name"), F.quarter("date").alias("quarter"),
                         F.dayofmonth("date").alias("day"), F.dayofweek("date").alias("weekday"),
                         day_name("date").alias("day_name"), week_of_year("date").alias("week"),
                         is_weekend("date").alias("is_weekend")))


def dim_status(spark: SparkSession) -> DataFrame:
    """The fixed order statuses with ids 1..5; id 1 is UNKNOWN."""
    rows = [(i + 1, name) for i, name in enumerate(STATUS_NAMES)]
    return spark.createDataFrame(rows, "status_id int, status string")


# ---------------------------------------------------------------- category

def category_name(raw: str = "category"):
    """Warehouse spelling of a category: spaces trimmed, upper-cased."""
    return F.upper(trim_spaces(raw))


def apply_dim_category(current: DataFrame, products: DataFrame) -> DataFrame:
    """Insert each new non-blank cleaned category once; keys follow
    (first batch holding the name, name) after the stored maximum."""
    seen = (products.select(category_name().alias("category_name"), "batch_id")
                    .filter(F.length("category_name") > 0)
                    .groupBy("category_name").agg(F.min("batch_id").alias("first_batch_id")))
    new = seen.join(current.select("category_name"), "category_name", "left_anti")
    keyed = assign_new_keys(new, ["first_batch_id", "category_name"], "category_key", existing=current)
    return current.unionByName(keyed.select(*current.columns))


# ---------------------------------------------------------------- customer

CUSTOMER_VALUES = ["full_name", "email", "phone", "city", "country", "segment"]


def customer_rows_by_batch(customers: DataFrame) -> DataFrame:
    """Latest valid line per (customer, batch), cleaned for the type 1 dimension."""
    latest = latest_per_key(customers.select(*ARRIVAL_ORDER, "customer_id", "first_name", "last_name",
                                             "email", "phone", "city", "country", "segment"),
                            ["customer_id", "batch_id"], ARRIVAL_ORDER)
    return latest.select(
        "customer_id", "batch_id",
        full_name("first_name", "last_name").alias("full_name"),
        clean_contact("email", NO_CONTACT).alias("email"),
        clean_contact("phone", NO_CONTACT).alias("phone"),
        clean_upper("city", UNKNOWN_PLACE).alias("city"),
        clean_upper("country", UNKNOWN_PLACE).alias("country"),
        clean_upper("segment", DEFAULT_SEGMENT).alias("segment"))


def merge_customers(current: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers after the batches of ``customers``, still without keys, and every insert or overwrite on the way.

    Email and phone are compared ignoring case (the stored spelling stays);
    the other values are already upper-cased.
    """
    compare = [F.col("full_name"), F.lower("email"), F.lower("phone"), F.col("city"),
               F.col("country"), F.col("segment")]
    base = current.select("customer_id", *CUSTOMER_VALUES,
                          F.col("first_batch_id").alias("created_batch_id"), "updated_batch_id")
    return scd1_merge(base, customer_rows_by_batch(customers), "customer_id", CUSTOMER_VALUES, compare)


def number_customers(current: DataFrame, merged: DataFrame, runs: DataFrame) -> DataFrame:
    """Type 1 customer dimension with stable surrogate keys, from ``merged`` customers: new ones
    are numbered by (first batch, customer id) after the largest stored key.
    """
    merged = merged.withColumnRenamed("created_batch_id", "first_batch_id")
    keys = current.select("customer_id", "customer_key", "registered_on")
    new = merged.join(keys.select("customer_id"), "customer_id", "left_anti").select("customer_id", "first_batch_id")
    new_keys = (assign_new_keys(new, ["first_batch_id", "customer_id"], "customer_key", existing=current)
                .join(F.broadcast(runs.select(F.col("batch_id").alias("first_batch_id"),
                                              F.col("run_date").alias("registered_on"))), "first_batch_id", "left")
                .select("customer_id", "customer_key", "registered_on"))
    return merged.join(keys.unionByName(new_keys), "customer_id").select(*current.columns)


# ---------------------------------------------------------------- product

PRODUCT_VALUES = ["product_name", "category", "price"]


def product_rows_by_batch(products: DataFrame) -> DataFrame:
    """Latest valid line per (product, batch), cleaned for the type 1 dimension."""
    latest = latest_per_key(products.select(*ARRIVAL_ORDER, "product_id", "product_name", "category", "price"),
                            ["product_id", "batch_id"], ARRIVAL_ORDER)
    return latest.select("product_id", "batch_id",
                         F.upper(trim_spaces("product_name")).alias("product_name"),
                         clean_upper("category", NO_CATEGORY).alias("category"),
                         F.col("price").cast("decimal(10,2)").alias("price"))


def apply_dim_product(current: DataFrame, changes: DataFrame,
                      products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type 1 product dimension; also returns the new change-log rows
    (product, batch, values) that as-of lookups of the sales load read."""
    incoming = product_rows_by_batch(products)
    compare = [F.col(c) for c in PRODUCT_VALUES]
    base = current.select("product_id", *PRODUCT_VALUES, "created_batch_id", "updated_batch_id")
    merged, writes = scd1_merge(base, incoming, "product_id", PRODUCT_VALUES, compare)
    keys = current.select("product_id", "product_key")
    new = merged.join(keys.select("product_id"), "product_id", "left_anti").select("product_id", "created_batch_id")
    new_keys = assign_new_keys(new, ["created_batch_id", "product_id"], "product_key",
                               existing=current).select("product_id", "product_key")
    out = (merged.join(keys.unionByName(new_keys), "product_id")
                 .withColumn("state", F.lit(ACTIVE_PRODUCT))
                 .select(*current.columns))
    return out, writes.select(*changes.columns)


# ---------------------------------------------------------------- customer history

HISTORY_TRACKED = ["first_name", "last_name", "email", "city", "country"]
HISTORY_CARRIED = ["segment"]


def history_rows_by_batch(customers: DataFrame) -> DataFrame:
    """Latest valid line per (customer, batch), cleaned for the type 2 history
    (all white space trimmed)."""
    latest = latest_per_key(customers.select(*ARRIVAL_ORDER, "customer_id", "first_name", "last_name",
                                             "email", "city", "country", "segment"),
                            ["customer_id", "batch_id"], ARRIVAL_ORDER)
    return latest.select(
        "customer_id", "batch_id",
        clean_upper("first_name", UNKNOWN_PLACE, whitespace=True).alias("first_name"),
        clean_upper("last_name", UNKNOWN_PLACE, whitespace=True).alias("last_name"),
        clean_contact("email", NO_CONTACT, whitespace=True).alias("email"),
        clean_upper("city", UNKNOWN_PLACE, whitespace=True).alias("city"),
        clean_upper("country", UNKNOWN_PLACE, whitespace=True).alias("country"),
        clean_upper("segment", DEFAULT_SEGMENT, whitespace=True).alias("segment"))


DEFAULT_MARK = dt.datetime(2000, 1, 1)


def history_marks(customers: DataFrame, runs: DataFrame, prior_mark: dt.datetime) -> DataFrame:
    """Per applied batch: the mark before it (``threshold``) and after it (``mark``).

    The mark is the greatest load time of valid customer lines applied so far.
    One row per batch: a table bounded by the number of runs, so its running
    window needs no partitioning.
    """
    per_batch = customers.groupBy("batch_id").agg(F.max("extracted_at").alias("_max"))
    start = zoneless(prior_mark)
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = (runs.select("batch_id").join(per_batch, "batch_id", "left")
                 .withColumn("mark", F.greatest(start, F.max("_max").over(upto)))
                 .withColumn("mark", F.coalesce("mark", start))
                 .withColumn("threshold", F.coalesce(F.lag("mark").over(Window.orderBy("batch_id")), start))
                 .withColumn("advanced", F.col("mark") > F.col("threshold")))
    return marks.select("batch_id", "threshold", "mark", "advanced")


def apply_dim_customer_history(current: DataFrame, customers: DataFrame, runs: DataFrame, marks: DataFrame,
                               keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Type 2 customer history over lines loaded after each batch's mark. ``keep`` is as in ``scd2_merge``.

    Returns (versions, outcomes per customer and batch)."""
    read = (customers.join(F.broadcast(marks.select("batch_id", "threshold")), "batch_id")
                     .filter(F.col("extracted_at") > F.col("threshold")))
    incoming = (history_rows_by_batch(read)
                .join(F.broadcast(runs.select("batch_id", F.col("started_at").alias("as_of"))), "batch_id"))
    return scd2_merge(current, incoming, "customer_id", HISTORY_TRACKED, HISTORY_CARRIED, keep=keep)
