"""Analytics queries against DuckDB SQL, and the sketches against exact figures."""

import math

import pytest

from ledgerstar.jobs import analytics
from ledgerstar.plans import analytics_sql as sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (analytics.customer_rfm, sql.CUSTOMER_RFM_SQL),
    (analytics.monthly_cohort_retention, sql.MONTHLY_COHORT_RETENTION_SQL),
    (analytics.product_pair_counts, sql.PRODUCT_PAIR_COUNTS_SQL),
    (analytics.order_fulfilment_times, sql.ORDER_FULFILMENT_TIMES_SQL),
    (analytics.price_change_history, sql.PRICE_CHANGE_HISTORY_SQL),
    (analytics.customer_duplicate_groups, sql.CUSTOMER_DUPLICATE_GROUPS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, query):
    assert_same_rows(job(spark, odd), odd, query)


def test_monthly_customer_estimates_within_five_percent(spark, sf001):
    from ledgerstar.plans.warehouse_sql import WAREHOUSE_CTE
    exact = {(r[0], r[1]): r[2] for r in duck(sf001).sql(
        "WITH " + WAREHOUSE_CTE + " SELECT year(order_date), month(order_date), count(DISTINCT customer_id) "
        "FROM fact_sales GROUP BY 1, 2").fetchall()}
    got = analytics.approx_monthly_customers(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r["year"], r["month"])]
        assert abs(r["customers_estimate"] - want) <= 0.05 * want


def test_quantiles_are_values_of_the_category_within_rank_error(spark, sf001):
    from ledgerstar.plans.warehouse_sql import WAREHOUSE_CTE
    totals = {}
    for cat, t in duck(sf001).sql("WITH " + WAREHOUSE_CTE + " SELECT category, total_price FROM fact_sales").fetchall():
        totals.setdefault(cat, []).append(t)
    for r in analytics.approx_line_total_quantiles(spark, sf001).collect():
        values = sorted(totals[r["category"]])
        n = len(values)
        assert r["lines"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "quantile must be a value of the category"
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_risk_model_beats_the_base_rate_on_held_out_orders(spark, sf001):
    from pyspark.sql import functions as F
    from ledgerstar.jobs.workspace import workspace
    from ledgerstar.plans import risk
    state = workspace(spark, sf001).state
    feats = risk.order_features(state.fact_orders, state.fact_order_lines, state.order_status_log).filter(
        F.col("label").isNotNull())
    # Whole orders are held out, with every status they were seen in.
    held_out = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    train, test = feats.filter(~held_out), feats.filter(held_out)
    model = risk.train(train)
    base = train.agg(F.avg("label")).first()[0]
    scored = risk.predict(model, test)
    eps = 1e-9
    ll = F.avg(-(F.col("label") * F.log(F.greatest(F.col("cancel_risk"), F.lit(eps)))
                 + (1 - F.col("label")) * F.log(F.greatest(1 - F.col("cancel_risk"), F.lit(eps)))))
    model_loss = scored.agg(ll).first()[0]
    base_loss = test.agg(F.avg(-(F.col("label") * math.log(base) + (1 - F.col("label")) * math.log(1 - base)))).first()[0]
    assert model_loss < 0.95 * base_loss
    open_scores = analytics.cancellation_risk_scores(spark, sf001)
    assert open_scores.count() == state.fact_orders.filter(~F.col("status_id").isin(risk.CANCELLED, risk.DELIVERED)).count()
    assert open_scores.filter((F.col("cancel_risk") < 0) | (F.col("cancel_risk") > 1)).count() == 0
