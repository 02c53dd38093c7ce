"""Reference SQL (DuckDB) for the dashboard figures over the sales fact."""

from ledgerstar.plans.warehouse_sql import WAREHOUSE_CTE


def _select(body: str) -> str:
    return "WITH " + WAREHOUSE_CTE + "\n" + body


KPI_SUMMARY_SQL = _select("""
SELECT count(*) AS lines, count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(avg(total_price), 0) AS DECIMAL(16,6)) AS avg_line_total,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM fact_sales""")

KPI_MONTHLY_SQL = _select("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       strftime(min(order_date), '%B') AS month_name, count(*) AS lines,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue, CAST(avg(total_price) AS DECIMAL(16,6)) AS avg_line_total,
       CAST(sum(quantity) AS BIGINT) AS units,
       strftime(min(order_date), '%B') || ' ' || CAST(year(min(order_date)) AS VARCHAR) AS label
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2""")

KPI_MONTHLY_FILTERED_SQL = _select("""
SELECT y.choice AS year_filter, c.choice AS category_filter, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, strftime(min(order_date), '%B') AS month_name, count(*) AS lines,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue, CAST(avg(total_price) AS DECIMAL(16,6)) AS avg_line_total,
       CAST(sum(quantity) AS BIGINT) AS units, strftime(min(order_date), '%B %Y') AS label
FROM fact_sales
JOIN (SELECT 'Todos' AS choice UNION ALL SELECT CAST(range AS VARCHAR) FROM range(2023, 2027)) y
  ON y.choice IN ('Todos', CAST(year(order_date) AS VARCHAR))
JOIN (SELECT 'Todas' AS choice UNION ALL SELECT category_name FROM dim_category) c ON c.choice IN ('Todas', category)
WHERE (y.choice = 'Todos' OR y.choice = CAST(year(order_date) AS VARCHAR)) AND (c.choice = 'Todas' OR c.choice = category)
GROUP BY 1, 2, 3, 4""")

KPI_CATEGORY_SQL = _select("""
SELECT category, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue, CAST(avg(unit_price) AS DECIMAL(16,6)) AS avg_unit_price
FROM fact_sales GROUP BY 1 ORDER BY revenue DESC, category""")

KPI_TOP_CUSTOMERS_SQL = _select("""
SELECT c.full_name, c.country, c.segment, CAST(sum(s.total_price) AS DECIMAL(22,2)) AS revenue, count(*) AS lines
FROM fact_sales s JOIN dim_customer c USING (customer_id)
GROUP BY 1, 2, 3 ORDER BY revenue DESC, full_name, country, segment LIMIT 10""")

KPI_QUARTERLY_SQL = _select("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter, count(*) AS lines,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       'Q' || CAST(quarter(min(order_date)) AS VARCHAR) || ' ' || CAST(year(min(order_date)) AS VARCHAR) AS label
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2""")

KPI_TOP_PRODUCTS_SQL = _select("""
SELECT p.product_name, p.category, CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(sum(s.total_price) AS DECIMAL(22,2)) AS revenue, CAST(avg(s.unit_price) AS DECIMAL(16,6)) AS avg_unit_price
FROM fact_sales s JOIN dim_product p USING (product_id)
GROUP BY 1, 2 ORDER BY units DESC, product_name, category LIMIT 10""")

KPI_TOP_PRODUCTS_LIST_PRICE_SQL = _select("""
SELECT p.product_name, p.category, p.price, CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(sum(s.total_price) AS DECIMAL(22,2)) AS revenue
FROM fact_sales s JOIN dim_product p USING (product_id)
GROUP BY 1, 2, 3 ORDER BY units DESC, product_name, category, price LIMIT 10""")

KPI_DAY_TYPE_SQL = _select("""
SELECT CASE WHEN dayofweek(order_date) IN (0, 6) THEN 'Fin de Semana' ELSE 'Día Laboral' END AS day_type,
       count(*) AS lines, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM fact_sales GROUP BY 1""")

KPI_DAILY_TREND_SQL = _select("""
SELECT order_date, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue, count(*) AS lines
FROM fact_sales GROUP BY 1 ORDER BY 1""")

KPI_REVENUE_SHARE_SQL = "WITH " + WAREHOUSE_CTE + """,
parts AS (
  SELECT 'category' AS breakdown, category AS label, sum(total_price) AS revenue FROM fact_sales GROUP BY 2
  UNION ALL
  SELECT 'day_type', CASE WHEN dayofweek(order_date) IN (0, 6) THEN 'Fin de Semana' ELSE 'Día Laboral' END,
         sum(total_price) FROM fact_sales GROUP BY 2)
SELECT breakdown, label, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY breakdown) AS DOUBLE), 0) AS share
FROM parts"""

FILTER_DOMAINS_SQL = _select("""
SELECT domain, value FROM (
  SELECT 'year' AS domain, CAST(y AS VARCHAR) AS value, y AS n
  FROM (SELECT DISTINCT year(d) AS y FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d))
  UNION ALL SELECT 'category', category_name, NULL FROM dim_category)
ORDER BY domain, n, value""")

ORDER_STATUS_SUMMARY_SQL = "WITH " + WAREHOUSE_CTE + """,
st AS (SELECT * FROM (VALUES (1, 'UNKNOWN'), (2, 'PENDING'), (3, 'SHIPPED'), (4, 'DELIVERED'), (5, 'CANCELLED'))
         t(status_id, status)),
per AS (SELECT status_id, count(*) AS n, sum(total) AS t FROM fact_orders GROUP BY 1)
SELECT st.status_id, st.status, coalesce(per.n, 0) AS orders, CAST(coalesce(per.t, 0) AS DECIMAL(22,2)) AS total,
       coalesce(per.n, 0) / nullif(sum(coalesce(per.n, 0)) OVER (), 0) AS share
FROM st LEFT JOIN per USING (status_id) ORDER BY st.status_id"""

# Every panel of the dashboard for every choice of its two filters, each from the sales fact itself.
DASHBOARD_REFRESH_SQL = "WITH " + WAREHOUSE_CTE + """,
choices AS (SELECT y AS year_filter, c AS category_filter
            FROM (SELECT 'Todos' AS y UNION ALL SELECT CAST(range AS VARCHAR) FROM range(2023, 2027))
            CROSS JOIN (SELECT 'Todas' AS c UNION ALL SELECT category_name FROM dim_category)),
s AS (SELECT year_filter, category_filter, f.*, u.full_name, u.country, u.segment, p.product_name, p.category AS p_now
      FROM choices JOIN fact_sales f ON year_filter IN ('Todos', CAST(year(order_date) AS VARCHAR))
                                    AND category_filter IN ('Todas', f.category)
      JOIN dim_customer u USING (customer_id) JOIN dim_product p USING (product_id)),
rows AS (
  SELECT 'kpi_summary' AS panel, c.year_filter, c.category_filter, '' AS label, '' AS detail, '' AS segment,
         count(order_id) AS lines, count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
         coalesce(sum(quantity), 0) AS units, coalesce(sum(total_price), 0) AS revenue, coalesce(avg(total_price), 0) AS average
  FROM choices c LEFT JOIN s USING (year_filter, category_filter) GROUP BY ALL
  UNION ALL
  SELECT 'kpi_monthly', year_filter, category_filter, strftime(order_date, '%B %Y'), '', '', count(*), NULL, NULL,
         sum(quantity), sum(total_price), avg(total_price) FROM s GROUP BY ALL
  UNION ALL
  SELECT 'kpi_quarterly', year_filter, category_filter, 'Q' || quarter(order_date) || ' ' || year(order_date), '', '',
         count(*), NULL, NULL, sum(quantity), sum(total_price), NULL FROM s GROUP BY ALL
  UNION ALL
  SELECT 'kpi_category', year_filter, category_filter, category, '', '', count(*), NULL, NULL, sum(quantity),
         sum(total_price), avg(unit_price) FROM s GROUP BY ALL
  UNION ALL
  SELECT 'kpi_day_type', year_filter, category_filter,
         CASE WHEN dayofweek(order_date) IN (0, 6) THEN 'Fin de Semana' ELSE 'Día Laboral' END, '', '', count(*), NULL, NULL,
         sum(quantity), sum(total_price), NULL FROM s GROUP BY ALL
  UNION ALL
  SELECT 'kpi_daily_trend', year_filter, category_filter, strftime(order_date, '%Y-%m-%d'), '', '', count(*), NULL, NULL,
         NULL, sum(total_price), NULL FROM s GROUP BY ALL
  UNION ALL
  SELECT * FROM (
    SELECT 'kpi_top_customers', year_filter, category_filter, full_name, country, segment, count(*), NULL, NULL, NULL,
           sum(total_price), NULL FROM s GROUP BY 2, 3, 4, 5, 6
    QUALIFY row_number() OVER (PARTITION BY year_filter, category_filter
                               ORDER BY sum(total_price) DESC, full_name, country, segment) <= 10)
  UNION ALL
  SELECT * FROM (
    SELECT 'kpi_top_products', year_filter, category_filter, product_name, p_now, '', NULL, NULL, NULL, sum(quantity),
           sum(total_price), avg(unit_price) FROM s GROUP BY 2, 3, 4, 5
    QUALIFY row_number() OVER (PARTITION BY year_filter, category_filter
                               ORDER BY sum(quantity) DESC, product_name, p_now) <= 10))
SELECT * FROM rows"""
