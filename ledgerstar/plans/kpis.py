"""Dashboard figures over the sales fact, with optional year and category filters.

The fact carries its order date and load-time category, so the filters and
most groupings need no join; the two top-10 lists join the final product or
customer dimension (one row per id). Aggregations run as partial then final
hash aggregates, and top-k uses ``orderBy(..).limit(k)`` which Spark plans as a
``TakeOrderedAndProject`` (a per-partition top-k, then a merge of k rows each).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.dates import is_weekend, month_name

WEEKEND_LABEL = "Fin de Semana"
WORKDAY_LABEL = "Día Laboral"
TOP_K = 10
# The filters' entries for "no filter".
ALL_YEARS = "Todos"
ALL_CATEGORIES = "Todas"


def sales_slice(sales: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    """Equality filters on the order date's year and the fact's category."""
    if year is not None:
        if "order_year" in sales.columns:
            sales = sales.filter(F.col("order_year") == F.lit(int(year)))
        sales = sales.filter(F.year("order_date") == F.lit(int(year)))
    if category is not None:
        sales = sales.filter(F.col("category") == F.lit(str(category)))
    return sales


def _lines() -> Column:
    return F.count(F.lit(1)).cast("bigint").alias("lines")


def _revenue() -> Column:
    return F.sum("total_price").cast("decimal(22,2)").alias("revenue")


def _units() -> Column:
    return F.sum("quantity").cast("bigint").alias("units")


def _avg_line() -> Column:
    return F.avg("total_price").cast("decimal(16,6)").alias("avg_line_total")


def kpi_summary(sales: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    s = sales_slice(sales, year, category)
    agg = s.agg(_lines(), F.countDistinct("customer_id").alias("customers"),
                F.countDistinct("product_id").alias("products"), _revenue(), _avg_line(), _units())
    zero = {"lines": 0, "customers": 0, "products": 0, "units": 0}
    return agg.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in zero
                        else F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
                        for c, t in [("lines", "bigint"), ("customers", "bigint"), ("products", "bigint"),
                                     ("revenue", "decimal(22,2)"), ("avg_line_total", "decimal(16,6)"),
                                     ("units", "bigint")]])


def kpi_monthly(sales: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    s = sales_slice(sales, year, category)
    out = (s.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(_lines(), _revenue(), _avg_line(), _units(),
                 F.first(month_name("order_date")).alias("month_name")))
    return (out.select("year", "month", "month_name", "lines", "revenue", "avg_line_total", "units",
                       F.concat_ws(" ", "month_name", F.col("year").cast("string")).alias("label"))
               .orderBy("year", "month"))


def kpi_monthly_filtered(sales: DataFrame, year: str | None = None, category: str | None = None) -> DataFrame:
    """Monthly sales for every choice of the year and category filters, "all" included.

    ``year`` and ``category`` keep one choice each. Lines are summed once per month and
    category; every sum then counts towards the four choices that let it pass.
    """
    chosen = sales_slice(sales, None if year in (None, ALL_YEARS) else int(year),
                         None if category in (None, ALL_CATEGORIES) else category)
    sums = (chosen.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "category")
                  .agg(F.count("*").alias("_n"), F.sum("total_price").alias("_revenue"), F.sum("quantity").alias("_units"),
                       F.first(month_name("order_date")).alias("month_name")))
    seen = (sums.withColumn("year_filter", F.explode(F.array(F.lit(ALL_YEARS), F.col("year").cast("string"))))
                .withColumn("category_filter", F.explode(F.array(F.lit(ALL_CATEGORIES), F.col("category")))))
    for column, choice in (("year_filter", year), ("category_filter", category)):
        if choice is not None:
            seen = seen.filter(F.col(column) == F.lit(choice))
    revenue = F.sum("_revenue").cast("decimal(22,2)")
    return (seen.groupBy("year_filter", "category_filter", "year", "month", "month_name")
                .agg(F.sum("_n").cast("bigint").alias("lines"), revenue.alias("revenue"),
                     (revenue / F.sum("_n").cast("decimal(14,0)")).cast("decimal(16,6)").alias("avg_line_total"),
                     F.sum("_units").cast("bigint").alias("units"))
                .withColumn("label", F.concat_ws(" ", "month_name", F.col("year").cast("string"))))


def kpi_category(sales: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    s = sales_slice(sales, year, category)
    return (s.groupBy("category")
             .agg(_lines(), _units(), _revenue(), F.avg("unit_price").cast("decimal(16,6)").alias("avg_unit_price"))
             .orderBy(F.desc("revenue"), "category"))


def kpi_top_customers(sales: DataFrame, dim_customer: DataFrame, year: int | None = None,
                      category: str | None = None) -> DataFrame:
    s = sales_slice(sales, year, category).select("customer_id", "total_price")
    cust = dim_customer.select("customer_id", "full_name", "country", "segment")
    per_customer = s.groupBy("customer_id").agg(F.sum("total_price").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    grouped = (per_customer.join(cust, "customer_id")
                           .groupBy("full_name", "country", "segment")
                           .agg(F.sum("_rev").cast("decimal(22,2)").alias("revenue"),
                                F.sum("_n").cast("bigint").alias("lines")))
    return grouped.orderBy(F.desc("revenue"), "full_name", "country", "segment").limit(TOP_K)


def kpi_quarterly(sales: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    s = sales_slice(sales, year, category)
    out = (s.groupBy(F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"))
            .agg(_lines(), _revenue(), _units()))
    return (out.withColumn("label", F.concat(F.lit("Q"), F.col("quarter").cast("string"), F.lit(" "),
                                             F.col("year").cast("string")))
               .orderBy("year", "quarter"))


def _top_products(sales: DataFrame, dim_product: DataFrame, with_price: bool) -> DataFrame:
    per_product = (sales.groupBy("product_id")
                        .agg(F.sum("quantity").alias("_units"), F.sum("total_price").alias("_rev"),
                             F.sum("unit_price").alias("_price_sum"), F.count("unit_price").alias("_price_n")))
    group = ["product_name", "category"] + (["price"] if with_price else [])
    prod = dim_product.select("product_id", *group)
    grouped = (per_product.join(prod, "product_id").groupBy(*group)
                          .agg(F.sum("_units").cast("bigint").alias("units"),
                               F.sum("_rev").cast("decimal(22,2)").alias("revenue"),
                               (F.sum("_price_sum") / F.sum("_price_n")).cast("decimal(16,6)").alias("avg_unit_price")))
    cols = group + ["units", "revenue"] + ([] if with_price else ["avg_unit_price"])
    return grouped.select(*cols).orderBy(F.desc("units"), *group).limit(TOP_K)


def kpi_top_products(sales: DataFrame, dim_product: DataFrame, year: int | None = None,
                     category: str | None = None) -> DataFrame:
    """Grouped by the product's current name and category; the category filter
    applies to the fact's load-time category."""
    return _top_products(sales_slice(sales, year, category), dim_product, with_price=False)


def kpi_top_products_list_price(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    return _top_products(sales, dim_product, with_price=True)


def day_type(order_date: str = "order_date") -> Column:
    return F.when(is_weekend(order_date), F.lit(WEEKEND_LABEL)).otherwise(F.lit(WORKDAY_LABEL))


def kpi_day_type(sales: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    s = sales_slice(sales, year, category)
    return s.groupBy(day_type().alias("day_type")).agg(_lines(), _revenue(), _units())


def kpi_daily_trend(sales: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    s = sales_slice(sales, year, category)
    return s.groupBy("order_date").agg(_revenue(), _lines()).orderBy("order_date")


def kpi_revenue_share(sales: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    """Share of revenue per category and per day type. The per-breakdown total
    comes from a window over the already aggregated rows (a handful per breakdown)."""
    s = sales_slice(sales, year, category)
    by_cat = s.groupBy(F.col("category").alias("label")).agg(_revenue()).withColumn("breakdown", F.lit("category"))
    by_day = s.groupBy(day_type().alias("label")).agg(_revenue()).withColumn("breakdown", F.lit("day_type"))
    both = by_cat.unionByName(by_day)
    total = F.sum("revenue").over(Window.partitionBy("breakdown"))
    share = F.when(total == 0, F.lit(None)).otherwise(F.col("revenue").cast("double") / total.cast("double"))
    return both.select("breakdown", "label", "revenue", share.alias("share"))


def filter_domains(dim_date: DataFrame, dim_category: DataFrame) -> DataFrame:
    years = dim_date.select(F.col("year")).distinct().select(F.lit("year").alias("domain"),
                                                             F.col("year").cast("string").alias("value"),
                                                             F.col("year").alias("_n"))
    cats = dim_category.select(F.lit("category").alias("domain"), F.col("category_name").alias("value"),
                               F.lit(None).cast("int").alias("_n"))
    return years.unionByName(cats).orderBy("domain", "_n", "value").drop("_n")


def order_status_summary(fact_orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Orders and their total per current status, with the share of all orders.
    The status list has five rows, so it is broadcast; statuses without orders show 0."""
    per = fact_orders.groupBy("status_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_t"))
    out = (F.broadcast(statuses).join(per, "status_id", "left")
            .select("status_id", "status", F.coalesce("_n", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("_t", F.lit(0)).cast("decimal(22,2)").alias("total")))
    all_orders = F.sum("orders").over(Window.partitionBy(F.lit(1)))
    return out.withColumn("share", F.when(all_orders == 0, F.lit(None))
                          .otherwise(F.col("orders") / all_orders)).orderBy("status_id")
