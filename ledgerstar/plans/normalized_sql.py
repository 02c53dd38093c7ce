"""Reference SQL (DuckDB) for the normalized operational model."""

from ledgerstar.plans.ingest_sql import LINES_CTE

NORMALIZED_CTE = LINES_CTE + r""",
n_p AS (SELECT *, regexp_replace(category, '^\s+|\s+$', '', 'g') AS cat,
               lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS fold FROM p_ok),
n_cat_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fold ORDER BY batch_id, file_name, line_no) AS rn
                               FROM n_p WHERE length(cat) > 0) WHERE rn = 1),
normalized_categories AS (
  SELECT row_number() OVER (ORDER BY batch_id, file_name, line_no) AS category_id, cat AS category_name,
         batch_id AS first_batch_id, fold FROM n_cat_first),
n_c_rank AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_id, file_name, line_no) AS rn FROM c_ok),
normalized_customers AS (
  SELECT customer_id, first_name, last_name, email, phone, city, country, coalesce(segment, 'General') AS segment,
         true AS active, batch_id FROM n_c_rank WHERE rn = 1),
n_p_rank AS (SELECT *, CASE WHEN length(cat) > 0 THEN
                         row_number() OVER (PARTITION BY product_id, length(cat) > 0 ORDER BY batch_id, file_name, line_no)
                       END AS rn FROM n_p),
normalized_products AS (
  SELECT p.product_id, p.product_name, c.category_name, p.price, p.stock, 'Activo' AS state, p.batch_id
  FROM n_p_rank p LEFT JOIN normalized_categories c USING (fold) WHERE p.rn = 1),
n_o AS (SELECT o.*,
               CASE WHEN regexp_full_match(trim(order_date), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(order_date) AS DATE)
                    WHEN regexp_full_match(trim(order_date), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                    THEN CAST(TRY_CAST(trim(order_date) AS TIMESTAMP) AS DATE) END AS odate,
               c.batch_id AS cust_batch
        FROM o_ok o LEFT JOIN normalized_customers c USING (customer_id)),
n_o2 AS (SELECT *, CASE WHEN odate IS NULL THEN 'bad_date'
                        WHEN cust_batch IS NULL OR cust_batch > batch_id THEN 'missing_customer' END AS reason0
         FROM n_o),
n_o_rank AS (SELECT *, CASE WHEN reason0 IS NULL THEN
                         row_number() OVER (PARTITION BY order_id, reason0 IS NULL ORDER BY batch_id, file_name, line_no)
                       END AS rn FROM n_o2),
normalized_orders AS (SELECT order_id, customer_id, odate AS order_date, status, batch_id FROM n_o_rank WHERE rn = 1),
n_l AS (SELECT l.*, CASE WHEN o.batch_id IS NULL OR o.batch_id > l.batch_id THEN 'missing_order'
                         WHEN p.batch_id IS NULL OR p.batch_id > l.batch_id THEN 'missing_product' END AS reason0
        FROM l_ok l LEFT JOIN normalized_orders o USING (order_id) LEFT JOIN normalized_products p USING (product_id)),
n_l_rank AS (SELECT *, CASE WHEN reason0 IS NULL THEN
                         row_number() OVER (PARTITION BY order_id, product_id, reason0 IS NULL
                                            ORDER BY batch_id, file_name, line_no) END AS rn FROM n_l),
normalized_order_lines AS (
  SELECT order_id, product_id, quantity, total_price,
         CAST(CAST((CAST(round(total_price * 100) AS BIGINT) * 2 + quantity) // (2 * quantity) AS DECIMAL(18,2)) * 0.01
              AS DECIMAL(10,2)) AS unit_price, batch_id
  FROM n_l_rank WHERE rn = 1),
constraint_rejects AS (
  SELECT 'customers' AS entity, batch_id, file_name, line_no, 'key_exists' AS reason FROM n_c_rank WHERE rn > 1
  UNION ALL SELECT 'products', batch_id, file_name, line_no,
                   CASE WHEN length(cat) = 0 THEN 'blank_category' ELSE 'key_exists' END
            FROM n_p_rank WHERE rn IS NULL OR rn > 1
  UNION ALL SELECT 'orders', batch_id, file_name, line_no, coalesce(reason0, 'key_exists')
            FROM n_o_rank WHERE rn IS NULL OR rn > 1
  UNION ALL SELECT 'order_lines', batch_id, file_name, line_no, coalesce(reason0, 'key_exists')
            FROM n_l_rank WHERE rn IS NULL OR rn > 1)
"""


def _select(body: str) -> str:
    return "WITH " + NORMALIZED_CTE + "\n" + body


NORMALIZED_CATEGORIES_SQL = _select("SELECT category_id, category_name, first_batch_id FROM normalized_categories")
NORMALIZED_CUSTOMERS_SQL = _select("SELECT * FROM normalized_customers")
NORMALIZED_PRODUCTS_SQL = _select("SELECT * FROM normalized_products")
NORMALIZED_ORDERS_SQL = _select("SELECT * FROM normalized_orders")
NORMALIZED_ORDER_LINES_SQL = _select("SELECT * FROM normalized_order_lines")
CONSTRAINT_REJECTS_SQL = _select("SELECT * FROM constraint_rejects")
