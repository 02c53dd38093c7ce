"""Reference SQL (DuckDB) for the analytics queries with an exact answer."""

from ledgerstar.plans.warehouse_sql import WAREHOUSE_CTE


def _select(body: str) -> str:
    return "WITH RECURSIVE " + WAREHOUSE_CTE + ",\n" + body


CUSTOMER_RFM_SQL = _select(r"""
base AS (SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS orders,
                CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue
         FROM fact_sales WHERE order_date < DATE '2027-01-01' GROUP BY 1)
SELECT customer_id, last_order_date, CAST(date_diff('day', last_order_date, DATE '2027-01-01') AS INTEGER) AS recency_days,
       orders, revenue,
       CAST(ntile(5) OVER (ORDER BY last_order_date, customer_id) AS INTEGER) AS r,
       CAST(ntile(5) OVER (ORDER BY orders, customer_id) AS INTEGER) AS f,
       CAST(ntile(5) OVER (ORDER BY revenue, customer_id) AS INTEGER) AS m
FROM base""")

MONTHLY_COHORT_RETENTION_SQL = _select(r"""
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       count(*) AS customers, any_value(sz.cohort_size) AS cohort_size,
       count(*) / any_value(sz.cohort_size) AS retention
FROM act a JOIN coh c USING (customer_id) JOIN sz USING (cohort_month) GROUP BY 1, 2""")

PRODUCT_PAIR_COUNTS_SQL = _select(r"""
bk AS (SELECT DISTINCT order_id, product_id FROM fact_sales),
n AS (SELECT count(DISTINCT order_id) AS n FROM fact_sales),
pp AS (SELECT product_id, count(*) AS w FROM bk GROUP BY 1),
pr AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
       FROM bk a JOIN bk b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
       HAVING count(*) >= 20)
SELECT product_a, product_b, orders, orders / n.n AS support, orders / pp.w AS confidence_ab
FROM pr JOIN pp ON pp.product_id = pr.product_a, n""")

ORDER_FULFILMENT_TIMES_SQL = _select(r"""
s AS (SELECT o.order_id, r.run_date,
             CASE upper(trim(o.status)) WHEN 'UNKNOWN' THEN 1 WHEN 'PENDING' THEN 2 WHEN 'SHIPPED' THEN 3
                  WHEN 'DELIVERED' THEN 4 WHEN 'CANCELLED' THEN 5 ELSE 1 END AS sid
      FROM o_ok o JOIN runs r USING (batch_id)),
p AS (SELECT order_id, min(run_date) AS placed_on, min(CASE WHEN sid = 3 THEN run_date END) AS shipped_on,
             min(CASE WHEN sid = 4 THEN run_date END) AS delivered_on, bool_or(sid = 5) AS cancelled
      FROM s GROUP BY 1)
SELECT order_id, placed_on, shipped_on, delivered_on,
       CAST(date_diff('day', placed_on, shipped_on) AS INTEGER) AS days_to_ship,
       CAST(date_diff('day', placed_on, delivered_on) AS INTEGER) AS days_to_deliver, cancelled
FROM p""")

PRICE_CHANGE_HISTORY_SQL = _select(r"""
q AS (SELECT product_id, batch_id, file_name, line_no, price,
             lag(price) OVER (PARTITION BY product_id ORDER BY batch_id, file_name, line_no) AS old_price FROM p_ok)
SELECT product_id, batch_id, file_name, line_no, old_price, price AS new_price,
       CASE WHEN old_price = 0 THEN NULL ELSE CAST(price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) * 100 END
         AS change_pct
FROM q WHERE old_price IS NOT NULL AND old_price <> price""")

CUSTOMER_DUPLICATE_GROUPS_SQL = _select(r"""
cv AS (SELECT DISTINCT customer_id, contact FROM (
         SELECT customer_id, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS contact FROM c_ok
         WHERE lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) LIKE '%@%'
         UNION ALL
         SELECT customer_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM c_ok
         WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 9)),
shared AS (SELECT contact FROM cv GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2),
e AS (SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM cv a JOIN cv b USING (contact)
      WHERE contact IN (SELECT contact FROM shared)),
reach(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM reach r JOIN e ON r.y = e.x)
SELECT x AS customer_id, min(y) AS group_id, count(DISTINCT y) AS group_size FROM reach GROUP BY 1""")
