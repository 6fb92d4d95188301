-- Creations paid by the very next event within 5 s, or timed out.
WITH o AS (SELECT *, LEAD(event_id) OVER w AS next_id, LEAD(event_type) OVER w AS next_type, LEAD(ts) OVER w AS next_ts
           FROM order_log WINDOW w AS (PARTITION BY order_id ORDER BY ts, event_id)),
c AS (SELECT *, next_ts IS NOT NULL AND next_ts - ts < INTERVAL 5 SECOND AS in_time FROM o WHERE event_type = 'create')
SELECT order_id, event_id AS create_id, ts AS create_ts,
       CASE WHEN in_time THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN in_time THEN next_id END AS pay_id,
       CASE WHEN in_time THEN next_ts END AS pay_ts,
       CASE WHEN NOT in_time THEN ts + INTERVAL 5 SECOND END AS timeout_at
FROM c WHERE NOT in_time OR next_type = 'pay'
