-- Periods of validity of every order's status.
WITH e AS (SELECT order_id, ts, arg_max(event_type, event_id) AS status, MAX(event_id) AS event_id
           FROM order_log GROUP BY order_id, ts),
b AS (SELECT *, LAG(status) OVER (PARTITION BY order_id ORDER BY ts) AS before FROM e)
SELECT order_id, ts AS valid_from, LEAD(ts) OVER (PARTITION BY order_id ORDER BY ts) AS valid_to, status, event_id
FROM b WHERE status IS DISTINCT FROM before
