"""Reference SQL (DuckDB) for the jobs that follow money through the warehouse."""

from ledgerstar.plans.ingest_sql import LINES_CTE
from ledgerstar.plans.normalized_sql import NORMALIZED_CTE
from ledgerstar.plans.warehouse_sql import WAREHOUSE_CTE

ORDER_RECONCILIATION_SQL = "WITH " + WAREHOUSE_CTE + NORMALIZED_CTE.removeprefix(LINES_CTE) + """,
a AS (SELECT order_id, sum(total_price) AS delivered FROM l_ok GROUP BY 1),
b AS (SELECT order_id, sum(total_price) AS operational FROM normalized_order_lines GROUP BY 1),
c AS (SELECT order_id, sum(total_price) AS sales FROM fact_sales GROUP BY 1),
d AS (SELECT order_id, sum(total_price) AS order_lines FROM fact_order_lines GROUP BY 1),
e AS (SELECT order_id, total AS order_header FROM fact_orders),
f AS (SELECT order_id, amount AS invoiced FROM fact_invoices)
SELECT order_id, delivered, operational, sales, order_lines, order_header, invoiced,
       coalesce(delivered = operational AND delivered = sales AND delivered = order_lines
                AND delivered = order_header AND delivered = invoiced, false) AS agrees,
       coalesce(delivered, 0) - coalesce(invoiced, 0) AS unbilled
FROM a FULL JOIN b USING (order_id) FULL JOIN c USING (order_id) FULL JOIN d USING (order_id)
       FULL JOIN e USING (order_id) FULL JOIN f USING (order_id)"""

SALES_FACT_BACKFILL_SQL = "WITH " + WAREHOUSE_CTE + """,
open AS (
  SELECT l.batch_id, l.file_name, l.line_no, l.order_id, l.product_id, o.customer_id, o.order_date, p.category,
         l.quantity, l.total_price, l.reason,
         min(l.batch_id) OVER (PARTITION BY l.order_id, l.product_id) AS first_batch
  FROM l_class2 l JOIN fact_orders o USING (order_id) JOIN dim_product p USING (product_id)
  WHERE l.reason IS NOT NULL AND o.order_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
    AND o.customer_id IN (SELECT customer_id FROM dim_customer)
    AND p.category IN (SELECT category_name FROM dim_category)
    AND NOT EXISTS (SELECT 1 FROM fact_sales s WHERE s.order_id = l.order_id AND s.product_id = l.product_id))
SELECT * EXCLUDE (first_batch),
       CAST(CAST((CAST(round(total_price * 100) AS BIGINT) * 2 + quantity) // (2 * quantity) AS DECIMAL(18,2)) * 0.01
            AS DECIMAL(10,2)) AS unit_price
FROM open WHERE batch_id = first_batch"""

SALES_BY_COUNTRY_AT_SALE_SQL = "WITH " + WAREHOUSE_CTE + """,
versions AS (SELECT customer_id, batch_id, country FROM h_open),
placed AS (
  SELECT year(s.order_date) AS year, s.total_price, coalesce(v.country, 'DESCONOCIDO') AS country_then,
         coalesce(h.country, 'DESCONOCIDO') AS country_now
  FROM fact_sales s ASOF LEFT JOIN versions v ON s.customer_id = v.customer_id AND s.batch_id >= v.batch_id
  LEFT JOIN dim_customer_history h ON h.customer_id = s.customer_id AND h.is_current),
sides AS (SELECT year, country_then AS country, 1 AS a, total_price AS b, 0 AS c, 0 AS d FROM placed
          UNION ALL SELECT year, country_now, 0, 0, 1, total_price FROM placed)
SELECT year, country, sum(a) AS lines_then, sum(b) AS revenue_then, sum(c) AS lines_now, sum(d) AS revenue_now
FROM sides GROUP BY 1, 2"""

REVENUE_RESTATEMENTS_SQL = "WITH " + WAREHOUSE_CTE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, batch_id, any_value(run_date) AS run_date,
       count(*) AS lines_added, sum(total_price) AS revenue_added,
       sum(sum(total_price)) OVER (PARTITION BY month ORDER BY batch_id) AS revenue_so_far,
       CAST(any_value(run_date) - last_day(month) AS INTEGER) AS days_after_close,
       CAST(revenue_so_far AS DOUBLE) / nullif(CAST(sum(sum(total_price)) OVER (PARTITION BY month) AS DOUBLE), 0)
         AS share_of_final
FROM fact_sales JOIN runs USING (batch_id) GROUP BY 1, 2"""

OFF_LIST_PRICE_SALES_SQL = "WITH " + WAREHOUSE_CTE + """,
priced AS (SELECT s.*, w.price AS list_price, s.quantity * w.price AS list_total
           FROM fact_sales s ASOF JOIN p_writes w ON s.product_id = w.product_id AND s.batch_id >= w.batch_id)
SELECT batch_id, file_name, line_no, order_id, product_id, quantity, list_price, total_price,
       total_price - list_total AS difference,
       CAST(total_price - list_total AS DOUBLE) / nullif(CAST(list_total AS DOUBLE), 0) * 100 AS difference_pct
FROM priced WHERE total_price <> list_total"""

# Every order's status after every run, spelled out in full.
NIGHTLY_ORDER_BACKLOG_SQL = "WITH " + WAREHOUSE_CTE + """,
kinds AS (SELECT * FROM (VALUES (1, 'UNKNOWN'), (2, 'PENDING'), (3, 'SHIPPED'), (4, 'DELIVERED'), (5, 'CANCELLED'))
            t(status_id, status)),
spans AS (SELECT order_id, batch_id AS since, status_id,
                 lead(batch_id) OVER (PARTITION BY order_id ORDER BY batch_id) AS until
          FROM (SELECT order_id, batch_id, status_id FROM o_ins
                UNION ALL SELECT order_id, batch_id, new_status_id FROM fact_orders_status_update)),
counted AS (SELECT r.batch_id, s.status_id, count(*) AS orders, sum(f.total) AS total, count_if(s.since = r.batch_id) AS entered
            FROM runs r JOIN spans s ON r.batch_id >= s.since AND (s.until IS NULL OR r.batch_id < s.until)
            JOIN fact_orders f USING (order_id) GROUP BY ALL),
gone AS (SELECT until AS batch_id, status_id, count(*) AS n FROM spans WHERE until IS NOT NULL GROUP BY ALL)
SELECT r.batch_id, r.run_date, k.status, coalesce(c.orders, 0) AS orders, coalesce(c.total, 0) AS total,
       coalesce(c.entered, 0) AS entered, coalesce(g.n, 0) AS left
FROM runs r CROSS JOIN kinds k LEFT JOIN counted c ON c.batch_id = r.batch_id AND c.status_id = k.status_id
LEFT JOIN gone g ON g.batch_id = r.batch_id AND g.status_id = k.status_id"""
