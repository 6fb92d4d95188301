-- Per-user sessions split where the gap exceeds 30 minutes.
WITH v AS (SELECT DISTINCT ON (visit_id) visit_id, user_id, url, ts FROM url_visits ORDER BY visit_id),
g AS (SELECT *, CASE WHEN LAG(ts) OVER (PARTITION BY user_id ORDER BY ts, visit_id) IS NULL
                       OR ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts, visit_id) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS brk FROM v),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY user_id ORDER BY ts, visit_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) + INTERVAL 30 MINUTE AS session_end,
       COUNT(*) AS visits, COUNT(DISTINCT url) AS urls
FROM s GROUP BY user_id, sid
