"""Sales analytics over the warehouse: sketches, RFM, cohorts, baskets, duplicates.

Every query reads the sales fact or the staged lines and runs as aggregates,
equi-joins and windows partitioned by a key; none gathers a group into one
task. Exact distinct counts and percentiles are replaced by sketches where
the figure allows an error (HyperLogLog++ and Greenwald-Khanna summaries).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.status import status_id, status_id_of
from ledgerstar.functions.text import trim_whitespace
from ledgerstar.operators.graph import connected_components
from ledgerstar.operators.ranking import ntile
from ledgerstar.operators.sequence import chunked_lag
from ledgerstar.sources.landing import ARRIVAL_ORDER

DISTINCT_RSD = 0.01          # HyperLogLog++ relative standard deviation
QUANTILE_ACCURACY = 10_000   # rank error at most n / accuracy
RFM_AS_OF = dt.date(2027, 1, 1)
MIN_PAIR_ORDERS = 20
PART = 256
MIN_PHONE_DIGITS = 9


def approx_monthly_customers(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
                 .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers_estimate")))


def approx_line_total_quantiles(sales: DataFrame) -> DataFrame:
    q = F.percentile_approx("total_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (sales.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
                 .select("category", "lines", F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
                         F.col("_q")[1].cast("decimal(12,2)").alias("p90")))


def contact_values(customers: DataFrame) -> DataFrame:
    """(customer_id, contact) pairs from valid customer lines: lower-cased trimmed
    emails holding an '@', and phones of at least nine digits."""
    email = F.lower(trim_whitespace("email"))
    phone = F.regexp_replace("phone", r"[^0-9]", "")
    emails = customers.select("customer_id", F.concat(F.lit("e:"), email).alias("contact"),
                              email.alias("_v")).filter(F.col("_v").contains("@"))
    phones = customers.select("customer_id", F.concat(F.lit("p:"), phone).alias("contact"),
                              phone.alias("_v")).filter(F.length("_v") >= MIN_PHONE_DIGITS)
    return emails.unionByName(phones).drop("_v").distinct()


def customer_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Customer ids linked by a shared contact value, directly or through a chain."""
    pairs = contact_values(customers)
    shared = (pairs.groupBy("contact").agg(F.countDistinct("customer_id").alias("_ids"))
                   .filter(F.col("_ids") >= 2).select("contact"))
    edges = pairs.join(shared, "contact", "left_semi")
    groups = connected_components(edges, node="customer_id", value="contact")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes, "component")
                  .select("customer_id", F.col("component").alias("group_id"),
                          F.col("group_size").cast("bigint")))


def customer_rfm(sales: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency, monetary value and their 1-5 quintile scores."""
    s = sales.filter(F.col("order_date") < F.lit(as_of))
    base = (s.groupBy("customer_id")
             .agg(F.max("order_date").alias("last_order_date"),
                  F.countDistinct("order_id").alias("orders"),
                  F.sum("total_price").cast("decimal(22,2)").alias("revenue"))
             .withColumn("recency_days", F.datediff(F.lit(as_of), "last_order_date").cast("int")))
    scored = ntile(base, ["last_order_date", "customer_id"], 5, "r")
    scored = ntile(scored, ["orders", "customer_id"], 5, "f")
    scored = ntile(scored, ["revenue", "customer_id"], 5, "m")
    return scored.select("customer_id", "last_order_date", "recency_days", F.col("orders").cast("bigint"),
                         "revenue", "r", "f", "m")


def monthly_cohort_retention(sales: DataFrame) -> DataFrame:
    active = (sales.select("customer_id", F.trunc("order_date", "month").alias("month"))
                   .distinct())
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = (active.join(cohort, "customer_id")
                    .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int")))
    return (joined.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("customers"))
                  .join(sizes, "cohort_month")
                  .select("cohort_month", "month_offset", F.col("customers").cast("bigint"),
                          F.col("cohort_size").cast("bigint"),
                          (F.col("customers") / F.col("cohort_size")).alias("retention")))


def product_pair_counts(sales: DataFrame, min_orders: int = MIN_PAIR_ORDERS,
                        keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Orders holding each unordered product pair, for pairs in at least ``min_orders``.

    A pair can only reach the threshold if both products do, so products below
    it are removed before the self-join on order id (the a-priori pruning);
    the join then only forms pairs of frequent products inside one order.
    Baskets are read several times by their order; ``keep`` may write them dealt by it and read them back.
    """
    baskets = keep(sales.select("order_id", "product_id")).distinct()
    n_orders = baskets.select("order_id").distinct().count()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_with"))
    frequent = per_product.filter(F.col("_with") >= min_orders)
    items = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    # A large order's pairs are spread over parts by their first product, PART products to each.
    parts = items.groupBy("order_id").agg(F.ceil(F.count("*") / PART).alias("_parts"))
    items = items.join(parts, "order_id")
    a = items.select("order_id", F.col("product_id").alias("product_a"),
                     F.pmod(F.xxhash64("product_id"), "_parts").alias("_part"))
    b = items.select("order_id", F.col("product_id").alias("product_b"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"))
    pairs = (a.join(b, ["order_id", "_part"]).filter(F.col("product_a") < F.col("product_b"))
              .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
              .filter(F.col("orders") >= min_orders))
    with_a = frequent.select(F.col("product_id").alias("product_a"), F.col("_with"))
    return (pairs.join(with_a, "product_a")
                 .select("product_a", "product_b", F.col("orders").cast("bigint"),
                         (F.col("orders") / F.lit(float(max(n_orders, 1)))).alias("support"),
                         (F.col("orders") / F.col("_with")).alias("confidence_ab")))


def order_fulfilment_times(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Run dates when each order was first seen, first shipped and first delivered."""
    seen = (orders.select("order_id", "batch_id", status_id("status").alias("_s"))
                  .join(runs.select("batch_id", "run_date"), "batch_id"))
    shipped, delivered, cancelled = (status_id_of("SHIPPED"), status_id_of("DELIVERED"),
                                     status_id_of("CANCELLED"))
    per = (seen.groupBy("order_id")
               .agg(F.min("run_date").alias("placed_on"),
                    F.min(F.when(F.col("_s") == shipped, F.col("run_date"))).alias("shipped_on"),
                    F.min(F.when(F.col("_s") == delivered, F.col("run_date"))).alias("delivered_on"),
                    F.max(F.col("_s") == cancelled).alias("cancelled")))
    return per.select("order_id", "placed_on", "shipped_on", "delivered_on",
                      F.datediff("shipped_on", "placed_on").cast("int").alias("days_to_ship"),
                      F.datediff("delivered_on", "placed_on").cast("int").alias("days_to_deliver"),
                      "cancelled")


def price_change_history(products: DataFrame) -> DataFrame:
    """Every valid product line whose price differs from the product's previous line."""
    lines = products.select("product_id", *ARRIVAL_ORDER, "price")
    lagged = chunked_lag(lines, "product_id", ARRIVAL_ORDER, "price", name="old_price")
    changed = lagged.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
    pct = F.when(F.col("old_price") == 0, F.lit(None)).otherwise(
        (F.col("price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double") * 100)
    return changed.select("product_id", "batch_id", "file_name", "line_no",
                          F.col("old_price").cast("decimal(10,2)"), F.col("price").cast("decimal(10,2)").alias("new_price"),
                          pct.alias("change_pct"))
