"""Dashboard figures against independent DuckDB SQL."""

import pytest

from ledgerstar.jobs import kpis
from ledgerstar.plans import kpis_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (kpis.kpi_summary, sql.KPI_SUMMARY_SQL, False),
    (kpis.kpi_monthly, sql.KPI_MONTHLY_SQL, True),
    (kpis.kpi_category, sql.KPI_CATEGORY_SQL, True),
    (kpis.kpi_top_customers, sql.KPI_TOP_CUSTOMERS_SQL, True),
    (kpis.kpi_quarterly, sql.KPI_QUARTERLY_SQL, True),
    (kpis.kpi_top_products, sql.KPI_TOP_PRODUCTS_SQL, True),
    (kpis.kpi_top_products_list_price, sql.KPI_TOP_PRODUCTS_LIST_PRICE_SQL, True),
    (kpis.kpi_day_type, sql.KPI_DAY_TYPE_SQL, False),
    (kpis.kpi_daily_trend, sql.KPI_DAILY_TREND_SQL, True),
    (kpis.kpi_revenue_share, sql.KPI_REVENUE_SHARE_SQL, False),
    (kpis.filter_domains, sql.FILTER_DOMAINS_SQL, True),
    (kpis.order_status_summary, sql.ORDER_STATUS_SUMMARY_SQL, True),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, query, ordered):
    assert_same_rows(job(spark, sf001), sf001, query, ordered=ordered)


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, query, ordered):
    assert_same_rows(job(spark, odd), odd, query, ordered=ordered)


def test_filters_that_match_nothing(spark, sf001):
    summary = kpis.kpi_summary(spark, sf001, year=1990).collect()
    assert len(summary) == 1 and all(v == 0 for v in summary[0])
    assert kpis.kpi_monthly(spark, sf001, category="NO SUCH CATEGORY").count() == 0


def test_filtered_totals_add_up(spark, sf001):
    total = kpis.kpi_summary(spark, sf001).collect()[0]["revenue"]
    by_year = sum(kpis.kpi_summary(spark, sf001, year=y).collect()[0]["revenue"] for y in range(2023, 2027))
    assert by_year == total
    cats = kpis.kpi_category(spark, sf001).collect()
    assert sum(r["revenue"] for r in cats) == total
    share = kpis.kpi_revenue_share(spark, sf001).collect()
    for breakdown in ("category", "day_type"):
        assert abs(sum(r["share"] for r in share if r["breakdown"] == breakdown) - 1.0) < 1e-9


def test_filtered_figures_match_reference_sql(spark, sf001):
    from ledgerstar.plans.warehouse_sql import WAREHOUSE_CTE
    top = kpis.kpi_category(spark, sf001).first()["category"]
    where = f"WHERE year(order_date) = 2024 AND category = '{top}'"
    summary = ("WITH " + WAREHOUSE_CTE + " SELECT count(*) AS lines, count(DISTINCT customer_id) AS customers, "
               "count(DISTINCT product_id) AS products, CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS revenue, "
               "CAST(coalesce(avg(total_price), 0) AS DECIMAL(16,6)) AS avg_line_total, "
               "CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM fact_sales " + where)
    assert_same_rows(kpis.kpi_summary(spark, sf001, year=2024, category=top), sf001, summary)
    daily = ("WITH " + WAREHOUSE_CTE + " SELECT order_date, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue, "
             "count(*) AS lines FROM fact_sales " + where + " GROUP BY 1 ORDER BY 1")
    assert_same_rows(kpis.kpi_daily_trend(spark, sf001, year=2024, category=top), sf001, daily, ordered=True)
    top_products = ("WITH " + WAREHOUSE_CTE + " SELECT p.product_name, p.category, CAST(sum(s.quantity) AS BIGINT) AS units, "
                    "CAST(sum(s.total_price) AS DECIMAL(22,2)) AS revenue, CAST(avg(s.unit_price) AS DECIMAL(16,6)) "
                    "AS avg_unit_price FROM fact_sales s JOIN dim_product p USING (product_id) "
                    "WHERE year(s.order_date) = 2024 AND s.category = '" + top + "' "
                    "GROUP BY 1, 2 ORDER BY units DESC, product_name, category LIMIT 10")
    assert_same_rows(kpis.kpi_top_products(spark, sf001, year=2024, category=top), sf001, top_products, ordered=True)
