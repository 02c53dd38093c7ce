"""Reference SQL (DuckDB) for the ingest queries, used to test the Spark jobs.

The landing tables are registered as views under their own names. Each
constant computes exactly what the job of the same name returns.
"""

# Read lines of completed batches, copies collapsed, with their broken rules.
LINES_CTE = r"""
runs AS (SELECT batch_id, run_date, started_at FROM load_runs WHERE status = 'completed'),
c_read AS (SELECT DISTINCT ON (batch_id, file_name, line_no) * FROM customer_rows
           WHERE batch_id IN (SELECT batch_id FROM runs)),
p_read AS (SELECT DISTINCT ON (batch_id, file_name, line_no) * FROM product_rows
           WHERE batch_id IN (SELECT batch_id FROM runs)),
o_read AS (SELECT DISTINCT ON (batch_id, file_name, line_no) * FROM order_rows
           WHERE batch_id IN (SELECT batch_id FROM runs)),
l_read AS (SELECT DISTINCT ON (batch_id, file_name, line_no) * FROM order_line_rows
           WHERE batch_id IN (SELECT batch_id FROM runs)),
c_chk AS (SELECT *, list_sort(list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(customer_id, '[0-9]+') AND TRY_CAST(customer_id AS BIGINT) > 0
                           AND length(customer_id) <= 50, false) THEN 'customer_id' END,
    CASE WHEN NOT coalesce(length(first_name) BETWEEN 1 AND 100, false) THEN 'first_name' END,
    CASE WHEN NOT coalesce(length(last_name) BETWEEN 1 AND 100, false) THEN 'last_name' END,
    CASE WHEN NOT coalesce(length(email) <= 200, false) THEN 'email' END,
    CASE WHEN NOT coalesce(length(phone) <= 100, false) THEN 'phone' END,
    CASE WHEN NOT coalesce(length(city) <= 100, false) THEN 'city' END,
    CASE WHEN NOT coalesce(length(country) <= 100, false) THEN 'country' END,
    CASE WHEN NOT (segment IS NULL OR length(segment) <= 50) THEN 'segment' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM c_read),
p_chk AS (SELECT *, list_sort(list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(product_id, '[0-9]+') AND TRY_CAST(product_id AS BIGINT) > 0
                           AND length(product_id) <= 50, false) THEN 'product_id' END,
    CASE WHEN NOT coalesce(length(product_name) BETWEEN 1 AND 200, false) THEN 'product_name' END,
    CASE WHEN NOT coalesce(length(category) <= 100, false) THEN 'category' END,
    CASE WHEN NOT coalesce(regexp_full_match(price, '[0-9]+(\.[0-9]{1,2})?') AND length(price) <= 50, false) THEN 'price' END,
    CASE WHEN NOT coalesce(regexp_full_match(stock, '[0-9]+') AND length(stock) <= 50, false) THEN 'stock' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM p_read),
o_chk AS (SELECT *, list_sort(list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(order_id, '[0-9]+') AND TRY_CAST(order_id AS BIGINT) > 0
                           AND length(order_id) <= 50, false) THEN 'order_id' END,
    CASE WHEN NOT coalesce(regexp_full_match(customer_id, '[0-9]+') AND TRY_CAST(customer_id AS BIGINT) > 0
                           AND length(customer_id) <= 50, false) THEN 'customer_id' END,
    CASE WHEN NOT coalesce(length(order_date) <= 50, false) THEN 'order_date' END,
    CASE WHEN NOT coalesce(length(status) <= 50, false) THEN 'status' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM o_read),
l_chk AS (SELECT *, list_sort(list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(order_id, '[0-9]+') AND TRY_CAST(order_id AS BIGINT) > 0
                           AND length(order_id) <= 50, false) THEN 'order_id' END,
    CASE WHEN NOT coalesce(regexp_full_match(product_id, '[0-9]+') AND TRY_CAST(product_id AS BIGINT) > 0
                           AND length(product_id) <= 50, false) THEN 'product_id' END,
    CASE WHEN NOT coalesce(regexp_full_match(quantity, '[0-9]+') AND TRY_CAST(quantity AS BIGINT) > 0
                           AND length(quantity) <= 50, false) THEN 'quantity' END,
    CASE WHEN NOT coalesce(regexp_full_match(total_price, '[0-9]+(\.[0-9]{1,2})?')
                           AND length(total_price) <= 50, false) THEN 'total_price' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM l_read),
c_ok AS (SELECT batch_id, file_name, line_no, extracted_at, CAST(customer_id AS BIGINT) AS customer_id,
                first_name, last_name, email, phone, city, country, segment
         FROM c_chk WHERE len(reasons) = 0),
p_ok AS (SELECT batch_id, file_name, line_no, extracted_at, CAST(product_id AS BIGINT) AS product_id,
                product_name, category, CAST(price AS DECIMAL(10,2)) AS price, TRY_CAST(stock AS INTEGER) AS stock
         FROM p_chk WHERE len(reasons) = 0),
o_ok AS (SELECT batch_id, file_name, line_no, extracted_at, CAST(order_id AS BIGINT) AS order_id,
                CAST(customer_id AS BIGINT) AS customer_id, order_date, status
         FROM o_chk WHERE len(reasons) = 0),
l_ok AS (SELECT batch_id, file_name, line_no, extracted_at, CAST(order_id AS BIGINT) AS order_id,
                CAST(product_id AS BIGINT) AS product_id, TRY_CAST(quantity AS INTEGER) AS quantity,
                TRY_CAST(total_price AS DECIMAL(12,2)) AS total_price
         FROM l_chk WHERE len(reasons) = 0)
"""

CSV_BATCH_INGEST_SQL = "WITH " + LINES_CTE + r"""
SELECT 'customers' AS entity, batch_id, file_name, line_no, len(reasons) = 0 AS valid, reasons FROM c_chk
UNION ALL SELECT 'products', batch_id, file_name, line_no, len(reasons) = 0, reasons FROM p_chk
UNION ALL SELECT 'orders', batch_id, file_name, line_no, len(reasons) = 0, reasons FROM o_chk
UNION ALL SELECT 'order_lines', batch_id, file_name, line_no, len(reasons) = 0, reasons FROM l_chk
"""

ROUTE_BY_SOURCE_SQL = r"""
SELECT file_name,
       CASE WHEN lower(file_name) LIKE '%customer%' THEN 'customers'
            WHEN lower(file_name) LIKE '%product%' THEN 'products'
            WHEN lower(file_name) LIKE '%order\_detail%' ESCAPE '\' THEN 'order_lines'
            WHEN lower(file_name) LIKE '%order%' THEN 'orders' END AS route
FROM (SELECT file_name FROM customer_rows UNION SELECT file_name FROM product_rows
      UNION SELECT file_name FROM order_rows UNION SELECT file_name FROM order_line_rows)
"""

ORDER_DATE_PARSE_SQL = r"""
WITH t AS (SELECT DISTINCT order_date FROM order_rows),
s AS (SELECT order_date, substr(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), 1, 19) AS x FROM t),
p AS (SELECT order_date,
             CASE WHEN regexp_full_match(x, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(x AS DATE) END AS iso,
             CASE WHEN regexp_full_match(x, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(x, '%d/%m/%Y') AS DATE) END AS day_first,
             CASE WHEN regexp_full_match(x, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(x, '%m/%d/%Y') AS DATE) END AS month_first,
             CASE WHEN regexp_full_match(x, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(TRY_CAST(x AS TIMESTAMP) AS DATE) END AS iso_time
      FROM s)
SELECT order_date, coalesce(iso, day_first, month_first, iso_time) AS parsed_date,
       CASE WHEN iso IS NOT NULL THEN 'iso' WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN month_first IS NOT NULL THEN 'month_first' WHEN iso_time IS NOT NULL THEN 'iso_time' END AS layout,
       CASE WHEN iso IS NOT NULL THEN iso
            WHEN day_first IS NULL AND month_first IS NULL THEN iso_time END AS strict_date
FROM p
"""

LATE_FILE_REPORT_SQL = r"""
WITH runs AS (SELECT batch_id, run_date FROM load_runs WHERE status = 'completed'),
allrows AS (
  SELECT 'customers' AS entity, batch_id, file_name, line_no FROM customer_rows
  UNION ALL SELECT 'products', batch_id, file_name, line_no FROM product_rows
  UNION ALL SELECT 'orders', batch_id, file_name, line_no FROM order_rows
  UNION ALL SELECT 'order_lines', batch_id, file_name, line_no FROM order_line_rows),
f AS (SELECT entity, batch_id, file_name, count(DISTINCT line_no) AS lines,
             count(*) - count(DISTINCT line_no) AS repeated_lines
      FROM allrows WHERE batch_id IN (SELECT batch_id FROM runs) GROUP BY ALL)
SELECT entity, f.batch_id, file_name, CAST(lines AS BIGINT) AS lines, CAST(repeated_lines AS BIGINT) AS repeated_lines,
       CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE) AS file_date,
       CAST(date_diff('day', CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE), run_date) - 1 AS INTEGER) AS days_late
FROM f JOIN runs USING (batch_id)
"""

ORDER_TOTALS_SQL = "WITH " + LINES_CTE + r"""
SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS total
FROM l_ok GROUP BY order_id
"""

STAGING_RETENTION_SQL = "WITH " + LINES_CTE + r""",
cut AS (SELECT max(started_at) - INTERVAL 30 DAY AS t FROM runs),
kept AS (
  SELECT 'customers' AS entity, batch_id, extracted_at FROM c_ok
  UNION ALL SELECT 'products', batch_id, extracted_at FROM p_ok
  UNION ALL SELECT 'orders', batch_id, extracted_at FROM o_ok
  UNION ALL SELECT 'order_lines', batch_id, extracted_at FROM l_ok)
SELECT entity, batch_id, count(*) AS rows FROM kept, cut WHERE extracted_at >= cut.t GROUP BY ALL
"""
