-- Creations and payments of one order in the same 5-second tumbling window.
SELECT o.event_id, p.payment_id, o.order_id,
       time_bucket(INTERVAL 5 SECOND, o.ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, o.ts) + INTERVAL 5 SECOND AS window_end,
       o.ts AS order_ts, p.ts AS payment_ts
FROM order_log o JOIN payment_log p
  ON o.order_id = p.order_id AND time_bucket(INTERVAL 5 SECOND, o.ts) = time_bucket(INTERVAL 5 SECOND, p.ts)
WHERE o.event_type = 'create'
