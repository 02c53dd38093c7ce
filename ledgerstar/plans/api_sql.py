"""Reference SQL (DuckDB) for the REST API records and what derives from them."""

from ledgerstar.plans.ingest_sql import LINES_CTE

API_CTE = r"""
fa AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, endpoint, page ORDER BY attempt DESC) AS rn
                      FROM api_responses) t
       WHERE rn = 1 AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
fi AS (SELECT endpoint, batch_id, page, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM fa),
fr AS (SELECT endpoint, batch_id, page, CAST(i + 1 AS INTEGER) AS position,
              json_extract(body, '$[' || CAST(i AS VARCHAR) || ']') AS rec FROM fi),
fv AS (SELECT endpoint, batch_id, page, position,
              CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) END AS id,
              CASE WHEN endpoint = '/posts' AND json_type(rec, '$.userId') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract_string(rec, '$.userId') AS BIGINT)
                   WHEN endpoint = '/comments' AND json_type(rec, '$.postId') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract_string(rec, '$.postId') AS BIGINT) END AS parent_id,
              CASE WHEN json_type(rec, '$.name') = 'VARCHAR' THEN json_extract_string(rec, '$.name') END AS name,
              CASE WHEN json_type(rec, '$.username') = 'VARCHAR' THEN json_extract_string(rec, '$.username') END AS username,
              CASE WHEN json_type(rec, '$.email') = 'VARCHAR' THEN json_extract_string(rec, '$.email') END AS email,
              CASE WHEN json_type(rec, '$.title') = 'VARCHAR' THEN json_extract_string(rec, '$.title') END AS title,
              CASE WHEN json_type(rec, '$.body') = 'VARCHAR' THEN json_extract_string(rec, '$.body') END AS body
       FROM fr),
api_records AS (
  SELECT *, coalesce(id IS NOT NULL AND CASE endpoint
             WHEN '/users' THEN name IS NOT NULL AND username IS NOT NULL AND email IS NOT NULL
             WHEN '/posts' THEN parent_id IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
             WHEN '/comments' THEN parent_id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL AND body IS NOT NULL
             ELSE false END, false) AS valid
  FROM fv),
posts_latest AS (
  SELECT id AS post_id, arg_max(parent_id, (batch_id, page, position)) AS user_id,
         arg_max(title, (batch_id, page, position)) AS title, arg_max(body, (batch_id, page, position)) AS body,
         min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, count(DISTINCT batch_id) AS versions
  FROM api_records WHERE endpoint = '/posts' AND valid GROUP BY id),
comments_staged AS (
  SELECT c.*, c.post_id IN (SELECT post_id FROM posts_latest) AS has_post FROM (
    SELECT id AS comment_id, arg_min(parent_id, (batch_id, page, position)) AS post_id,
           arg_min(name, (batch_id, page, position)) AS name, arg_min(email, (batch_id, page, position)) AS email,
           arg_min(body, (batch_id, page, position)) AS body, min(batch_id) AS batch_id, 'API' AS source
    FROM api_records WHERE endpoint = '/comments' AND valid AND length(name) <= 500 AND length(email) <= 200
    GROUP BY id) c),
user_activity AS (
  SELECT u.user_id, count(p.post_id) AS posts, coalesce(sum(pc.n), 0) AS comments
  FROM (SELECT DISTINCT id AS user_id FROM api_records WHERE endpoint = '/users' AND valid) u
  LEFT JOIN posts_latest p ON p.user_id = u.user_id
  LEFT JOIN (SELECT post_id, count(*) AS n FROM comments_staged GROUP BY 1) pc ON pc.post_id = p.post_id
  GROUP BY u.user_id)
"""

API_BATCH_INGEST_SQL = ("WITH " + API_CTE +
                        "SELECT endpoint, batch_id, page, position, id, parent_id, valid FROM api_records")
API_POSTS_LATEST_SQL = "WITH " + API_CTE + "SELECT * FROM posts_latest"
STAGE_API_COMMENTS_SQL = "WITH " + API_CTE + "SELECT * FROM comments_staged"
API_USER_ACTIVITY_SQL = "WITH " + API_CTE + "SELECT user_id, posts, CAST(comments AS BIGINT) AS comments FROM user_activity"

LOAD_AUDIT_COUNTS_SQL = "WITH " + LINES_CTE + "," + API_CTE + r"""
SELECT batch_id, entity, count(*) AS read, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT valid) AS invalid, count(*) FILTER (WHERE valid) AS staged
FROM (SELECT batch_id, 'customers' AS entity, len(reasons) = 0 AS valid FROM c_chk
      UNION ALL SELECT batch_id, 'products', len(reasons) = 0 FROM p_chk
      UNION ALL SELECT batch_id, 'orders', len(reasons) = 0 FROM o_chk
      UNION ALL SELECT batch_id, 'order_lines', len(reasons) = 0 FROM l_chk
      UNION ALL SELECT batch_id, CASE endpoint WHEN '/users' THEN 'users' WHEN '/posts' THEN 'posts'
                                               WHEN '/comments' THEN 'comments' END, valid
      FROM api_records WHERE batch_id IN (SELECT batch_id FROM runs))
GROUP BY 1, 2"""

SOURCE_RECORD_COUNTS_SQL = "WITH " + LINES_CTE + "," + API_CTE + r""",
csv AS (SELECT batch_id, count(*) AS n FROM (
            SELECT batch_id FROM c_ok UNION ALL SELECT batch_id FROM p_ok
            UNION ALL SELECT batch_id FROM o_ok UNION ALL SELECT batch_id FROM l_ok) GROUP BY 1),
api AS (SELECT batch_id, count(*) AS n FROM api_records WHERE valid GROUP BY 1)
SELECT r.batch_id, coalesce(csv.n, 0) AS csv_records, 0 AS sql_records, coalesce(api.n, 0) AS api_records,
       coalesce(csv.n, 0) + coalesce(api.n, 0) AS total
FROM runs r LEFT JOIN csv USING (batch_id) LEFT JOIN api USING (batch_id)"""

GROUPED_JSON_LANDING_SQL = "WITH " + LINES_CTE + "," + API_CTE + r""",
latest AS (SELECT max(batch_id) AS b FROM runs),
tags AS (
  SELECT file_name AS tag FROM c_ok WHERE batch_id = (SELECT b FROM latest)
  UNION ALL SELECT file_name FROM p_ok WHERE batch_id = (SELECT b FROM latest)
  UNION ALL SELECT file_name FROM o_ok WHERE batch_id = (SELECT b FROM latest)
  UNION ALL SELECT file_name FROM l_ok WHERE batch_id = (SELECT b FROM latest)
  UNION ALL SELECT endpoint FROM api_records WHERE valid AND batch_id = (SELECT b FROM latest))
SELECT translate(coalesce(tag, 'unknown'), '/\', '__') AS group_name, count(*) AS records FROM tags GROUP BY 1"""

CSV_EXPORT_SQL = "WITH " + LINES_CTE + r"""
SELECT customer_id, first_name, last_name, email, phone, city, country, segment
FROM c_chk WHERE len(reasons) = 0"""
