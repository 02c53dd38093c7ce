"""Fact loads: sales lines, orders with their status changes, order lines, invoices.

A batch's header for an order is its latest valid order line for that order
id. Lookups that say "after batch b" read the dimensions as they stood after
b: a customer or category counts from its first batch on, and a product's
category comes from its change log as of b. That keeps every load repeatable:
replaying an old batch sees the same dimensions it saw the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.casts import unit_price
from ledgerstar.functions.dates import strict_date
from ledgerstar.functions.status import status_id
from ledgerstar.operators.ordering import earliest_per_key, latest_per_key
from ledgerstar.operators.sequence import mark_changes
from ledgerstar.plans.dimensions import CALENDAR_END, CALENDAR_START
from ledgerstar.sources.landing import ARRIVAL_ORDER

# Reasons a valid order line stays out of the sales fact, in the order tested.
SALES_REJECT_REASONS = ["no_header_in_batch", "bad_date", "date_out_of_range", "unknown_customer",
                        "unknown_product", "unknown_category", "pair_already_stored"]

# After every batch id.
LAST_BATCH = 2**63 - 1


def batch_headers(orders: DataFrame) -> DataFrame:
    """One header per (order, batch): the batch's latest valid order line."""
    # Dates are read first, since they are shorter than their texts.
    dated = orders.select(*ARRIVAL_ORDER, "order_id", "customer_id", strict_date("order_date").alias("order_date"), "status")
    latest = latest_per_key(dated, ["order_id", "batch_id"], ARRIVAL_ORDER)
    return latest.select("order_id", "batch_id", "customer_id", "status", "order_date",
                         status_id("status").alias("status_id"))


def batch_order_totals(lines: DataFrame) -> DataFrame:
    """Sum of valid line totals per (order, batch), computed with a partial aggregate."""
    return (lines.groupBy("order_id", "batch_id")
                 .agg(F.sum("total_price").alias("total")))


def new_fact_orders(current: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders not stored yet: inserted once, by the first batch whose header has a
    usable date, with that batch's line total."""
    new_headers = (headers.drop("status").filter(F.col("order_date").isNotNull())
                          .join(current.select("order_id"), "order_id", "left_anti"))
    first = earliest_per_key(new_headers, ["order_id"], ["batch_id"])
    return (first.join(batch_order_totals(lines), ["order_id", "batch_id"], "left")
                 .select("order_id", "customer_id", "order_date",
                         F.coalesce("total", F.lit(0)).cast("decimal(22,2)").alias("total"),
                         "status_id", F.col("batch_id").alias("inserted_batch_id"),
                         F.col("batch_id").alias("status_batch_id"))
                 .select(*current.columns))


def status_moves(orders: DataFrame, headers: DataFrame) -> DataFrame:
    """Status changes that headers bring to ``orders``, each from the status before it.
    Only headers later than an order's last change count."""
    stored = orders.select("order_id", F.col("status_batch_id").alias("_since"), F.col("status_id").alias("_stored"))
    before = F.lag(F.struct("status_id")).over(Window.partitionBy("order_id").orderBy("batch_id"))
    return (headers.select("order_id", "batch_id", "status_id").join(stored, "order_id")
                   .filter(F.col("batch_id") > F.col("_since"))
                   .withColumn("_prev", F.coalesce(before, F.struct(F.col("_stored").alias("status_id"))))
                   .select("order_id", "batch_id", F.col("_prev.status_id").alias("old_status_id"),
                           F.col("status_id").alias("new_status_id"))
                   .filter(~F.col("old_status_id").eqNullSafe(F.col("new_status_id"))))


def moved_orders(orders: DataFrame, moves: DataFrame) -> DataFrame:
    """``orders`` with the status of their last move."""
    last = (moves.groupBy("order_id")
                 .agg(F.max_by("new_status_id", "batch_id").alias("_status"),
                      F.max("batch_id").alias("_status_batch")))
    return (orders.join(last, "order_id", "left")
                  .withColumn("status_id", F.coalesce("_status", "status_id"))
                  .withColumn("status_batch_id", F.coalesce("_status_batch", "status_batch_id"))
                  .select(*orders.columns))


def apply_fact_order_lines(current: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """New order-line facts: each distinct (order, product, quantity, total)
    not yet stored, from the first batch at or after the order's insertion
    that delivered it."""
    keys = ["order_id", "product_id", "quantity", "total_price"]
    attached = (lines.select("batch_id", *keys)
                     .join(orders.select("order_id", "inserted_batch_id"), "order_id")
                     .filter(F.col("inserted_batch_id") <= F.col("batch_id")))
    stored = current.select(*keys).join(lines.select("order_id").distinct(), "order_id", "left_semi")
    new = (attached.groupBy(*keys).agg(F.min("batch_id").alias("batch_id"))
                   .join(stored, keys, "left_anti")
                   .withColumn("unit_price", unit_price("total_price", "quantity")))
    return new.select(*current.columns)


def apply_fact_invoices(current: DataFrame, orders: DataFrame) -> DataFrame:
    """New invoices: one per stored order not yet invoiced, for its total."""
    new = (orders.join(current.select("order_id"), "order_id", "left_anti")
                 .select("order_id", "customer_id", F.col("total").alias("amount"),
                         F.col("inserted_batch_id").alias("invoice_batch_id")))
    return new.select(*current.columns)


def category_spans(product_changes: DataFrame, categories: DataFrame) -> DataFrame:
    """The batches over which a product kept one category, from ``_from`` to before ``_until``, and
    the first batch of that category. Changes of other values open no span, so a product has few.

    ``product_changes``: the product change log. ``categories``: category_name, first_batch_id."""
    turns = mark_changes(product_changes.select("product_id", "batch_id", "category"), "product_id",
                         [F.col("category")]).filter("_changed")
    until = F.lead("batch_id", 1, LAST_BATCH).over(Window.partitionBy("product_id").orderBy("batch_id"))
    cats = categories.select(F.col("category_name").alias("p_category"), F.col("first_batch_id").alias("_cat_from"))
    return (turns.select("product_id", F.col("category").alias("p_category"), F.col("batch_id").alias("_from"),
                         until.alias("_until"))
                 .join(cats, "p_category", "left"))


def classify_sales_lines(lines: DataFrame, headers: DataFrame, customers: DataFrame,
                         spans: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Every staged order line with the attributes the sales fact needs and the
    first reason (or null) that keeps it out.

    ``customers``: customer_id, first_batch_id. ``spans``: see ``category_spans``.
    """
    cust = customers.select("customer_id", F.col("first_batch_id").alias("_cust_from"))
    hdr = (headers.join(cust, "customer_id", "left")
                  .select("order_id", "batch_id", F.col("customer_id").alias("h_customer_id"),
                          F.col("order_date").alias("h_order_date"), F.col("status").alias("h_status"),
                          (F.col("_cust_from") <= F.col("batch_id")).alias("_cust_ok"),
                          F.lit(True).alias("_has_header")))
    in_span = ((F.col("l.product_id") == F.col("p.product_id"))
               & (F.col("batch_id") >= F.col("_from")) & (F.col("batch_id") < F.col("_until")))
    # Products first: every later step is keyed by the order, so lines dealt by it are moved for their products only.
    joined = (lines.select(*ARRIVAL_ORDER, "order_id", "product_id", "quantity", "total_price").alias("l")
                   .join(spans.alias("p"), in_span, "left")
                   .select("l.*", "p_category", (F.col("_cat_from") <= F.col("batch_id")).alias("_cat_ok"))
                   .join(hdr, ["order_id", "batch_id"], "left"))
    in_calendar = F.col("h_order_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    reason = (F.when(F.col("_has_header").isNull(), "no_header_in_batch")
               .when(F.col("h_order_date").isNull(), "bad_date")
               .when(~in_calendar, "date_out_of_range")
               .when(~F.coalesce("_cust_ok", F.lit(False)), "unknown_customer")
               .when(F.col("p_category").isNull(), "unknown_product")
               .when(~F.coalesce("_cat_ok", F.lit(False)), "unknown_category"))
    classified = joined.withColumn("reason", reason)
    # Stored pairs only for orders of these lines: a nightly batch's check reads
    # the stored keys once and shuffles only the matching ones.
    stored_pairs = (stored_sales.select("order_id", "product_id")
                                .join(lines.select("order_id").distinct(), "order_id", "left_semi")
                                .distinct().withColumn("_stored", F.lit(True)))
    pair = Window.partitionBy("order_id", "product_id")
    eligible = F.col("reason").isNull()
    first_batch = F.min(F.when(eligible, F.col("batch_id"))).over(pair)
    return (classified.join(stored_pairs, ["order_id", "product_id"], "left")
                      .withColumn("reason", F.when(eligible & (F.col("_stored").isNotNull()
                                                               | (F.col("batch_id") > first_batch)),
                                                   "pair_already_stored").otherwise(F.col("reason")))
                      .drop("_stored", "_cust_ok", "_cat_ok", "_has_header"))


def sales_fact_rows(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("reason").isNull())
                      .select("batch_id", "file_name", "line_no", "order_id", "product_id",
                              F.col("h_customer_id").alias("customer_id"),
                              F.col("h_order_date").alias("order_date"),
                              F.col("p_category").alias("category"),
                              "quantity", "total_price",
                              unit_price("total_price", "quantity").alias("unit_price"),
                              F.col("h_status").alias("status")))


def sales_rejects(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("reason").isNotNull())
                      .select("batch_id", "file_name", "line_no", "reason"))
