"""Reference SQL (DuckDB) for the star-schema loads, used to test the Spark jobs.

It restates the loads independently: windows over each key's batches, an
ASOF join for the product category as of a batch, and plain aggregates. Money
is handled in decimals; the unit price is computed in integer cents so its
half-up rounding is exact.
"""

from ledgerstar.plans.ingest_sql import LINES_CTE

WAREHOUSE_CTE = LINES_CTE + r""",
-- dimensions -------------------------------------------------------------
cat AS (SELECT upper(trim(category)) AS category_name, min(batch_id) AS first_batch_id
        FROM p_ok WHERE length(upper(trim(category))) > 0 GROUP BY 1),
dim_category AS (SELECT row_number() OVER (ORDER BY first_batch_id, category_name) AS category_key,
                        category_name, first_batch_id FROM cat),
c_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, batch_id
                                                       ORDER BY file_name DESC, line_no DESC) AS rn FROM c_ok)
           WHERE rn = 1),
c_clean AS (SELECT customer_id, batch_id,
                   upper(coalesce(trim(first_name), '') || ' ' || coalesce(trim(last_name), '')) AS full_name,
                   coalesce(nullif(trim(email), ''), 'N/A') AS email,
                   coalesce(nullif(trim(phone), ''), 'N/A') AS phone,
                   upper(coalesce(nullif(trim(city), ''), 'DESCONOCIDO')) AS city,
                   upper(coalesce(nullif(trim(country), ''), 'DESCONOCIDO')) AS country,
                   upper(coalesce(nullif(trim(segment), ''), 'GENERAL')) AS segment
            FROM c_last),
c_seq AS (SELECT *,
                 lag(full_name) OVER w AS p_full_name, lag(lower(email)) OVER w AS p_email,
                 lag(lower(phone)) OVER w AS p_phone, lag(city) OVER w AS p_city,
                 lag(country) OVER w AS p_country, lag(segment) OVER w AS p_segment,
                 row_number() OVER w AS k
          FROM c_clean WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id)),
c_writes AS (SELECT * FROM c_seq
             WHERE k = 1 OR p_full_name <> full_name OR p_email <> lower(email) OR p_phone <> lower(phone)
                OR p_city <> city OR p_country <> country OR p_segment <> segment),
dim_customer AS (
  SELECT w.customer_id, w.full_name, w.email, w.phone, w.city, w.country, w.segment,
         r.run_date AS registered_on, f.first_batch_id, w.batch_id AS updated_batch_id,
         row_number() OVER (ORDER BY f.first_batch_id, w.customer_id) AS customer_key
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC) AS rl FROM c_writes) w
  JOIN (SELECT customer_id, min(batch_id) AS first_batch_id FROM c_clean GROUP BY 1) f USING (customer_id)
  JOIN runs r ON r.batch_id = f.first_batch_id
  WHERE w.rl = 1),
p_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, batch_id
                                                       ORDER BY file_name DESC, line_no DESC) AS rn FROM p_ok)
           WHERE rn = 1),
p_clean AS (SELECT product_id, batch_id, upper(trim(product_name)) AS product_name,
                   upper(coalesce(nullif(trim(category), ''), 'SIN CATEGORÍA')) AS category, price
            FROM p_last),
p_seq AS (SELECT *, lag(product_name) OVER w AS p_name, lag(category) OVER w AS p_cat,
                 lag(price) OVER w AS p_price, row_number() OVER w AS k
          FROM p_clean WINDOW w AS (PARTITION BY product_id ORDER BY batch_id)),
p_writes AS (SELECT product_id, batch_id, product_name, category, price FROM p_seq
             WHERE k = 1 OR p_name <> product_name OR p_cat <> category OR p_price <> price),
dim_product AS (
  SELECT product_id, product_name, category, price, 'ACTIVO' AS state, created_batch_id,
         batch_id AS updated_batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_id DESC) AS rl,
               min(batch_id) OVER (PARTITION BY product_id) AS created_batch_id FROM p_writes)
  WHERE rl = 1),
-- customer history ---------------------------------------------------------
h_batch AS (SELECT r.batch_id, r.started_at, max(c.extracted_at) AS mx
            FROM runs r LEFT JOIN c_ok c USING (batch_id) GROUP BY ALL),
h_marks AS (SELECT batch_id, started_at,
                   greatest(TIMESTAMP '2000-01-01 00:00:00',
                            coalesce(max(mx) OVER (ORDER BY batch_id ROWS UNBOUNDED PRECEDING),
                                     TIMESTAMP '2000-01-01 00:00:00')) AS mark
            FROM h_batch),
h_marks2 AS (SELECT *, coalesce(lag(mark) OVER (ORDER BY batch_id), TIMESTAMP '2000-01-01 00:00:00') AS threshold
             FROM h_marks),
h_read AS (SELECT c.* FROM c_ok c JOIN h_marks2 m USING (batch_id) WHERE c.extracted_at > m.threshold),
h_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, batch_id
                                                       ORDER BY file_name DESC, line_no DESC) AS rn FROM h_read)
           WHERE rn = 1),
h_clean AS (SELECT customer_id, batch_id,
                   upper(coalesce(nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), ''), 'DESCONOCIDO')) AS first_name,
                   upper(coalesce(nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), ''), 'DESCONOCIDO')) AS last_name,
                   coalesce(nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), ''), 'N/A') AS email,
                   upper(coalesce(nullif(regexp_replace(city, '^\s+|\s+$', '', 'g'), ''), 'DESCONOCIDO')) AS city,
                   upper(coalesce(nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), ''), 'DESCONOCIDO')) AS country,
                   upper(coalesce(nullif(regexp_replace(segment, '^\s+|\s+$', '', 'g'), ''), 'GENERAL')) AS segment
            FROM h_last),
h_seq AS (SELECT *, lag(first_name) OVER w AS a, lag(last_name) OVER w AS b, lag(email) OVER w AS c,
                 lag(city) OVER w AS d, lag(country) OVER w AS e, row_number() OVER w AS k
          FROM h_clean WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id)),
h_open AS (SELECT h.*, m.started_at AS valid_from FROM h_seq h JOIN runs m USING (batch_id)
           WHERE k = 1 OR a <> first_name OR b <> last_name OR c <> email OR d <> city OR e <> country),
dim_customer_history AS (
  SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, email, city, country,
         segment, valid_from,
         coalesce(lead(valid_from) OVER w, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
         lead(valid_from) OVER w IS NULL AS is_current
  FROM h_open WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id)),
history_watermark AS (
  SELECT batch_id, mark, mark > threshold AS advanced FROM h_marks2),
-- facts --------------------------------------------------------------------
hdr AS (SELECT order_id, batch_id, customer_id, status,
               CASE WHEN regexp_full_match(trim(order_date), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(order_date) AS DATE)
                    WHEN regexp_full_match(trim(order_date), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                    THEN CAST(TRY_CAST(trim(order_date) AS TIMESTAMP) AS DATE) END AS order_date,
               CASE upper(trim(status)) WHEN 'UNKNOWN' THEN 1 WHEN 'PENDING' THEN 2 WHEN 'SHIPPED' THEN 3
                    WHEN 'DELIVERED' THEN 4 WHEN 'CANCELLED' THEN 5 ELSE 1 END AS status_id
        FROM (SELECT *, row_number() OVER (PARTITION BY order_id, batch_id ORDER BY file_name DESC, line_no DESC) AS rn
              FROM o_ok) WHERE rn = 1),
cust_first AS (SELECT customer_id, first_batch_id FROM dim_customer),
l_prod AS (SELECT l.*, w.category AS p_category
           FROM l_ok l ASOF LEFT JOIN p_writes w ON l.product_id = w.product_id AND l.batch_id >= w.batch_id),
l_class AS (
  SELECT l.*, h.customer_id AS h_customer_id, h.order_date AS h_order_date, h.status AS h_status,
         CASE WHEN h.order_id IS NULL THEN 'no_header_in_batch'
              WHEN h.order_date IS NULL THEN 'bad_date'
              WHEN h.order_date NOT BETWEEN DATE '2023-01-01' AND DATE '2026-12-31' THEN 'date_out_of_range'
              WHEN cf.first_batch_id IS NULL OR cf.first_batch_id > l.batch_id THEN 'unknown_customer'
              WHEN l.p_category IS NULL THEN 'unknown_product'
              WHEN dc.first_batch_id IS NULL OR dc.first_batch_id > l.batch_id THEN 'unknown_category' END AS r0
  FROM l_prod l
  LEFT JOIN hdr h ON h.order_id = l.order_id AND h.batch_id = l.batch_id
  LEFT JOIN cust_first cf ON cf.customer_id = h.customer_id
  LEFT JOIN dim_category dc ON dc.category_name = l.p_category),
l_class2 AS (
  SELECT *, CASE WHEN r0 IS NULL AND batch_id > min(CASE WHEN r0 IS NULL THEN batch_id END)
                                        OVER (PARTITION BY order_id, product_id)
                 THEN 'pair_already_stored' ELSE r0 END AS reason
  FROM l_class),
fact_sales AS (
  SELECT batch_id, file_name, line_no, order_id, product_id, h_customer_id AS customer_id, h_order_date AS order_date,
         p_category AS category, quantity, total_price,
         CAST(CAST((CAST(round(total_price * 100) AS BIGINT) * 2 + quantity) // (2 * quantity) AS DECIMAL(18,2)) * 0.01
              AS DECIMAL(10,2)) AS unit_price,
         h_status AS status
  FROM l_class2 WHERE reason IS NULL),
sales_fact_rejects AS (SELECT batch_id, file_name, line_no, reason FROM l_class2 WHERE reason IS NOT NULL),
o_ins AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id) AS rn
                         FROM hdr WHERE order_date IS NOT NULL) WHERE rn = 1),
o_tot AS (SELECT order_id, batch_id, sum(total_price) AS total FROM l_ok GROUP BY ALL),
o_seq AS (SELECT h.order_id, h.batch_id, h.status_id, i.batch_id AS ins_batch,
                 lag(h.status_id) OVER (PARTITION BY h.order_id ORDER BY h.batch_id) AS prev_status
          FROM hdr h JOIN o_ins i ON i.order_id = h.order_id AND h.batch_id >= i.batch_id),
fact_orders_status_update AS (
  SELECT order_id, batch_id, CAST(prev_status AS INTEGER) AS old_status_id, CAST(status_id AS INTEGER) AS new_status_id
  FROM o_seq WHERE batch_id > ins_batch AND status_id <> prev_status),
fact_orders AS (
  SELECT i.order_id, i.customer_id, i.order_date, CAST(coalesce(t.total, 0) AS DECIMAL(22,2)) AS total,
         CAST(coalesce(last_s.status_id, i.status_id) AS INTEGER) AS status_id,
         i.batch_id AS inserted_batch_id, coalesce(last_s.batch_id, i.batch_id) AS status_batch_id
  FROM o_ins i
  LEFT JOIN o_tot t ON t.order_id = i.order_id AND t.batch_id = i.batch_id
  LEFT JOIN (SELECT order_id, arg_max(new_status_id, batch_id) AS status_id, max(batch_id) AS batch_id
             FROM fact_orders_status_update GROUP BY 1) last_s ON last_s.order_id = i.order_id),
fact_order_lines AS (
  SELECT l.order_id, l.product_id, l.quantity, l.total_price,
         CAST(CAST((CAST(round(l.total_price * 100) AS BIGINT) * 2 + l.quantity) // (2 * l.quantity) AS DECIMAL(18,2)) * 0.01
              AS DECIMAL(10,2)) AS unit_price,
         min(l.batch_id) AS batch_id
  FROM l_ok l JOIN fact_orders o ON o.order_id = l.order_id AND o.inserted_batch_id <= l.batch_id
  GROUP BY l.order_id, l.product_id, l.quantity, l.total_price),
fact_invoices AS (
  SELECT order_id, customer_id, total AS amount, inserted_batch_id AS invoice_batch_id FROM fact_orders)
"""


def _select(body: str) -> str:
    return "WITH " + WAREHOUSE_CTE + "\n" + body


DIM_CATEGORY_SQL = _select("SELECT category_key, category_name, first_batch_id FROM dim_category")
DIM_CUSTOMER_SQL = _select("SELECT customer_id, full_name, email, phone, city, country, segment, registered_on, "
                           "updated_batch_id FROM dim_customer")
DIM_CUSTOMER_KEYS_SQL = _select("SELECT customer_id, customer_key, first_batch_id FROM dim_customer")
DIM_PRODUCT_SQL = _select("SELECT * FROM dim_product")
DIM_CUSTOMER_HISTORY_SQL = _select("SELECT * FROM dim_customer_history")
HISTORY_WATERMARK_SQL = _select("SELECT * FROM history_watermark")
FACT_SALES_SQL = _select("SELECT * FROM fact_sales")
SALES_FACT_REJECTS_SQL = _select("SELECT * FROM sales_fact_rejects")
FACT_ORDERS_SQL = _select("SELECT * FROM fact_orders")
FACT_ORDERS_STATUS_UPDATE_SQL = _select("SELECT * FROM fact_orders_status_update")
FACT_ORDER_LINES_SQL = _select("SELECT * FROM fact_order_lines")
FACT_INVOICES_SQL = _select("SELECT * FROM fact_invoices")
