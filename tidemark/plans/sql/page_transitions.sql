-- Moves from one page directly to the next within 30 minutes.
WITH v AS (SELECT DISTINCT visit_id, user_id, url, ts FROM url_visits WHERE url IS NOT NULL),
m AS (SELECT user_id, url AS from_url, ts, LEAD(url) OVER w AS to_url, LEAD(ts) OVER w AS next_ts
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ts, visit_id)),
g AS (SELECT from_url, to_url, COUNT(*) AS moves, COUNT(DISTINCT user_id) AS users
      FROM m WHERE next_ts <= ts + INTERVAL 30 MINUTE GROUP BY from_url, to_url)
SELECT from_url, to_url, moves, users, moves / SUM(moves) OVER (PARTITION BY from_url) AS share FROM g
