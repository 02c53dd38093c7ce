"""Operational-model loads against independent DuckDB SQL."""

import pytest

from ledgerstar.jobs import normalized
from ledgerstar.plans import normalized_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (normalized.normalized_categories, sql.NORMALIZED_CATEGORIES_SQL),
    (normalized.normalized_customers, sql.NORMALIZED_CUSTOMERS_SQL),
    (normalized.normalized_products, sql.NORMALIZED_PRODUCTS_SQL),
    (normalized.normalized_orders, sql.NORMALIZED_ORDERS_SQL),
    (normalized.normalized_order_lines, sql.NORMALIZED_ORDER_LINES_SQL),
    (normalized.constraint_rejects, sql.CONSTRAINT_REJECTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, query):
    assert_same_rows(job(spark, odd), odd, query)


def test_every_valid_line_is_a_winner_or_a_reject(spark, sf001):
    from ledgerstar.jobs.workspace import workspace
    m = normalized.model(spark, sf001)
    ws = workspace(spark, sf001)
    won = {"customers": m.customers.count(), "products": m.products.count(),
           "orders": m.orders.count(), "order_lines": m.order_lines.count()}
    rejected = {r["entity"]: r["count"] for r in m.rejects.groupBy("entity").count().collect()}
    for entity, n in won.items():
        assert n + rejected.get(entity, 0) == ws.staged(entity).count()


def test_parents_are_written_once_for_the_tables_that_refer_to_them(spark, sf0001):
    found = normalized.model(spark, sf0001, normalized.PARENTS)
    assert all("/model-" in f for name in normalized.PARENTS for f in getattr(found, name).inputFiles())
