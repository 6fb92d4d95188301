-- Changelog of the per-user count of non-null URLs in visit_id order.
WITH v AS (
  SELECT DISTINCT ON (visit_id) visit_id, user_id, url FROM url_visits ORDER BY visit_id
), c AS (
  SELECT visit_id, user_id, url,
         COUNT(*) OVER w AS seen, COUNT(url) OVER w AS cnt
  FROM v
  WINDOW w AS (PARTITION BY user_id ORDER BY visit_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT visit_id, '+I' AS op, user_id, cnt FROM c WHERE seen = 1
UNION ALL
SELECT visit_id, '-U', user_id, cnt - 1 FROM c WHERE seen > 1 AND url IS NOT NULL
UNION ALL
SELECT visit_id, '+U', user_id, cnt FROM c WHERE seen > 1 AND url IS NOT NULL
