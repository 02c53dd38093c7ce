"""Jobs that follow money through the warehouse, against independent DuckDB SQL."""

import pytest

from ledgerstar.jobs import kpis, revenue
from ledgerstar.plans import kpis_sql, revenue_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (revenue.order_reconciliation, sql.ORDER_RECONCILIATION_SQL),
    (revenue.sales_fact_backfill, sql.SALES_FACT_BACKFILL_SQL),
    (revenue.sales_by_country_at_sale, sql.SALES_BY_COUNTRY_AT_SALE_SQL),
    (revenue.revenue_restatements, sql.REVENUE_RESTATEMENTS_SQL),
    (revenue.off_list_price_sales, sql.OFF_LIST_PRICE_SALES_SQL),
    (revenue.nightly_order_backlog, sql.NIGHTLY_ORDER_BACKLOG_SQL),
    (kpis.kpi_monthly_filtered, kpis_sql.KPI_MONTHLY_FILTERED_SQL),
    (kpis.dashboard_refresh, kpis_sql.DASHBOARD_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, query):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source_dir), source_dir, query)


def test_one_choice_gives_its_part_of_all_choices(spark, sf0001):
    every = kpis.kpi_monthly_filtered(spark, sf0001).collect()
    category = next(r.category_filter for r in every if r.category_filter != "Todas")
    for year, name in [("2024", None), (None, category), ("Todos", "Todas"), ("2024", category)]:
        want = [r for r in every if year in (None, r.year_filter) and name in (None, r.category_filter)]
        assert sorted(kpis.kpi_monthly_filtered(spark, sf0001, year, name).collect()) == sorted(want)
