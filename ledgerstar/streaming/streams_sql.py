"""Reference SQL (DuckDB) for what the streaming jobs end with."""

from ledgerstar.plans.ingest_sql import LINES_CTE
from ledgerstar.plans.warehouse_sql import WAREHOUSE_CTE

ORDER_LINES_STREAM_INGEST_SQL = "WITH " + LINES_CTE + """
SELECT batch_id, file_name, line_no, order_id, product_id, quantity, total_price FROM l_ok"""

ORDER_STATUS_STREAM_SQL = "WITH " + LINES_CTE + r""",
s AS (SELECT order_id, batch_id, file_name, line_no,
             CASE upper(trim(status)) WHEN 'UNKNOWN' THEN 1 WHEN 'PENDING' THEN 2 WHEN 'SHIPPED' THEN 3
                  WHEN 'DELIVERED' THEN 4 WHEN 'CANCELLED' THEN 5 ELSE 1 END AS sid FROM o_ok),
q AS (SELECT *, lag(sid) OVER (PARTITION BY order_id ORDER BY batch_id, file_name, line_no) AS prev FROM s)
SELECT order_id, CAST(arg_max(sid, (batch_id, file_name, line_no)) AS INTEGER) AS status_id,
       arg_max(batch_id, (batch_id, file_name, line_no)) AS status_batch_id,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> sid) AS BIGINT) AS changes
FROM q GROUP BY order_id"""

STREAMING_DAILY_REVENUE_SQL = "WITH " + WAREHOUSE_CTE + """
SELECT order_date, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue, count(*) AS lines
FROM fact_sales GROUP BY 1"""

BATCH_REPLAY_IDEMPOTENCE_SQL = "WITH " + WAREHOUSE_CTE + """
SELECT table_name, n AS rows_after_once, n AS rows_after_replay, CAST(0 AS BIGINT) AS changed_rows FROM (
  SELECT 'dim_status' AS table_name, CAST(5 AS BIGINT) AS n
  UNION ALL SELECT 'dim_category', count(*) FROM dim_category
  UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
  UNION ALL SELECT 'dim_product', count(*) FROM dim_product
  UNION ALL SELECT 'dim_customer_history', count(*) FROM dim_customer_history
  UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
  UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
  UNION ALL SELECT 'fact_order_lines', count(*) FROM fact_order_lines
  UNION ALL SELECT 'fact_invoices', count(*) FROM fact_invoices)"""
