"""Checks that follow money and orders through the warehouse, batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.casts import unit_price
from ledgerstar.functions.status import STATUS_NAMES
from ledgerstar.operators.sequence import asof_by_batch
from ledgerstar.plans.dimensions import CALENDAR_END, CALENDAR_START, UNKNOWN_PLACE

MONEY = "decimal(22,2)"


def order_reconciliation(sources: dict[str, DataFrame]) -> DataFrame:
    """Every order's total in each of ``sources``, (order_id, amount) rows under a column's name.

    A total is null where a source has no row of the order. Each source is summed first, so that
    only one narrow row per order and source is moved to where all of an order's totals meet.
    ``agrees`` tells whether all totals are there and equal; ``unbilled`` is the
    ``delivered`` total less the ``invoiced`` one.
    """
    rows = None
    for name, amounts in sources.items():
        part = (amounts.groupBy("order_id").agg(F.sum("amount").cast(MONEY).alias("amount"))
                       .withColumn("source", F.lit(name)))
        rows = part if rows is None else rows.unionByName(part)
    totals = rows.repartition("order_id").groupBy("order_id").agg(
        *[F.max(F.when(F.col("source") == name, F.col("amount"))).alias(name) for name in sources])
    first, *others = sources
    same = F.lit(True)
    for name in others:
        same = same & F.coalesce(F.col(name) == F.col(first), F.lit(False))
    unbilled = F.coalesce("delivered", F.lit(0)) - F.coalesce("invoiced", F.lit(0))
    return totals.withColumn("agrees", same).withColumn("unbilled", unbilled.cast(MONEY))


def recovered_sales(classified: DataFrame, sales: DataFrame, orders: DataFrame, customers: DataFrame,
                    products: DataFrame, categories: DataFrame) -> DataFrame:
    """Refused order lines that the finished warehouse can resolve.

    Headers, customers and products that arrived after a line's batch count here.
    Pairs of order and product that the sales fact holds stay as they are, and of
    several batches with lines of one pair only the earliest is recovered.
    """
    pair = ["order_id", "product_id"]
    refused = classified.filter(F.col("reason").isNotNull()).select(
        "batch_id", "file_name", "line_no", *pair, "quantity", "total_price", "reason")
    known_orders = (orders.filter(F.col("order_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)))
                          .join(customers.select("customer_id"), "customer_id", "left_semi")
                          .select("order_id", "customer_id", "order_date"))
    known_products = (products.join(categories.select(F.col("category_name").alias("category")), "category", "left_semi")
                              .select("product_id", "category"))
    # The product join comes first: the next exchange lets adaptive execution split a very common product.
    found = (refused.join(known_products, "product_id").join(known_orders, "order_id")
                    .join(sales.select(*pair), pair, "left_anti"))
    earliest = found.groupBy(*pair).agg(F.min("batch_id").alias("batch_id"))
    return (found.join(earliest, [*pair, "batch_id"], "left_semi")
                 .select("batch_id", "file_name", "line_no", *pair, "customer_id", "order_date", "category",
                         "quantity", "total_price", unit_price("total_price", "quantity").alias("unit_price"), "reason"))


def sales_by_country(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Yearly lines and revenue by the customer's country when the sale was loaded, and by the present one.

    Sales are summed per customer, batch and year first, so a customer with very
    many orders meets the history as at most one row a batch and year.
    """
    keys = ["customer_id", "batch_id"]
    per = sales.groupBy(*keys, F.year("order_date").alias("year")).agg(
        F.count("*").alias("lines"), F.sum("total_price").alias("revenue"))
    then = asof_by_batch(per, history, "customer_id", ["country"]).withColumnRenamed("country", "then")
    now = history.filter("is_current").select("customer_id", F.col("country").alias("now"))
    both = per.join(then, keys, "left").join(now, "customer_id", "left")
    sides = both.select("year", "lines", "revenue", F.explode(F.array(
        *[F.struct(F.lit(side).alias("side"), F.coalesce(side, F.lit(UNKNOWN_PLACE)).alias("country"))
          for side in ("then", "now")])).alias("at")).select("year", "lines", "revenue", "at.*")

    def total(column: str, side: str, kind: str):
        return F.sum(F.when(F.col("side") == side, F.col(column)).otherwise(0)).cast(kind).alias(f"{column}_{side}")

    return sides.groupBy("year", "country").agg(
        *[total(column, side, kind) for side in ("then", "now") for column, kind in (("lines", "bigint"), ("revenue", MONEY))])


def revenue_restatements(sales: DataFrame, runs: DataFrame) -> DataFrame:
    """How each month's revenue grew with every batch that added to it.

    Sales are summed per month and batch first; a month's window then holds one row a run.
    """
    added = sales.groupBy(F.trunc("order_date", "month").alias("month"), "batch_id").agg(
        F.count("*").alias("lines_added"), F.sum("total_price").cast(MONEY).alias("revenue_added"))
    by_batch = Window.partitionBy("month").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = F.sum("revenue_added").over(by_batch).cast(MONEY)
    final = F.sum("revenue_added").over(Window.partitionBy("month")).cast("double")
    return (added.join(F.broadcast(runs.select("batch_id", "run_date")), "batch_id")
                 .withColumn("revenue_so_far", so_far)
                 .select("month", "batch_id", "run_date", "lines_added", "revenue_added", "revenue_so_far",
                         F.datediff("run_date", F.last_day("month")).alias("days_after_close"),
                         F.when(final != 0, F.col("revenue_so_far").cast("double") / final).alias("share_of_final")))


def off_list_price_sales(sales: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Sales whose total isn't quantity times the list price in force once their batch was loaded.

    Prices are looked up once per product and batch, so a product with very many sales is spread over its batches.
    """
    keys = ["product_id", "batch_id"]
    prices = asof_by_batch(sales, price_changes, "product_id", ["price"]).withColumnRenamed("price", "list_price")
    list_total = (F.col("quantity") * F.col("list_price")).cast(MONEY)
    difference = (F.col("total_price") - list_total).cast(MONEY)
    return (sales.join(prices, keys).filter(F.col("total_price") != list_total)
                 .select("batch_id", "file_name", "line_no", "order_id", "product_id", "quantity", "list_price", "total_price",
                         difference.alias("difference"),
                         F.when(list_total != 0, difference.cast("double") / list_total.cast("double") * 100)
                          .alias("difference_pct")))


def order_backlog(orders: DataFrame, status_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Orders and their total in each status after every run, with those that entered and left it.

    An order moves at most once a run. All moves are summed per run and status before
    the running totals, which cover one row a run.
    """
    move = F.struct("batch_id", "old_status_id", "new_status_id")
    moves = status_log.groupBy("order_id").agg(F.sort_array(F.collect_list(move)).alias("moves"))
    first = F.coalesce(F.try_element_at("moves", F.lit(1))["old_status_id"], "status_id")
    steps = F.concat(
        F.array(F.struct(F.col("inserted_batch_id").alias("batch_id"), first.alias("status_id"), F.lit(1).alias("sign"))),
        F.transform(F.coalesce("moves", F.array()), lambda m: F.struct(
            m["batch_id"].alias("batch_id"), m["new_status_id"].alias("status_id"), F.lit(1).alias("sign"))),
        F.transform(F.coalesce("moves", F.array()), lambda m: F.struct(
            m["batch_id"].alias("batch_id"), m["old_status_id"].alias("status_id"), F.lit(-1).alias("sign"))))
    changes = (orders.join(moves, "order_id", "left").select("total", F.explode(steps).alias("step"))
                     .groupBy("step.batch_id", "step.status_id")
                     .agg(F.count(F.when(F.col("step.sign") > 0, 1)).alias("entered"),
                          F.count(F.when(F.col("step.sign") < 0, 1)).alias("left"),
                          F.sum(F.col("total") * F.col("step.sign")).cast(MONEY).alias("moved")))
    names = F.array(*[F.lit(name) for name in STATUS_NAMES])
    every = runs.select("batch_id", "run_date", F.posexplode(names).alias("status_no", "status")).withColumn(
        "status_id", F.col("status_no") + 1)
    upto = Window.partitionBy("status").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (every.join(changes, ["batch_id", "status_id"], "left").fillna(0, ["entered", "left", "moved"])
                 .select("batch_id", "run_date", "status", F.sum(F.col("entered") - F.col("left")).over(upto).alias("orders"),
                         F.sum("moved").over(upto).cast(MONEY).alias("total"), "entered", "left"))
