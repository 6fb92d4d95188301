-- Arrival rows per visit and one follow-up per (user, proc_ts + 10 s).
WITH v AS (SELECT DISTINCT ON (visit_id) visit_id, user_id, proc_ts FROM url_visits ORDER BY visit_id)
SELECT user_id, 'arrival' AS kind, proc_ts AS at, visit_id FROM v
UNION ALL
SELECT DISTINCT user_id, 'followup', proc_ts + INTERVAL 10 SECOND, NULL::BIGINT FROM v
