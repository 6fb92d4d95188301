-- Payments per day, channel and outcome, and created orders without any payment.
WITH c AS (SELECT order_id, MIN(ts) AS created FROM order_log WHERE event_type = 'create' GROUP BY order_id),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ts, payment_id) AS nth FROM payment_log),
o AS (SELECT p.ts::DATE AS day, channel, amount,
             CASE WHEN created IS NULL THEN 'no_order' WHEN nth = 1 THEN 'settled' ELSE 'repeated' END AS outcome
      FROM p LEFT JOIN c USING (order_id)
      UNION ALL
      SELECT created::DATE, NULL, NULL, 'unpaid' FROM c WHERE order_id NOT IN (SELECT order_id FROM payment_log))
SELECT day, channel, outcome, COUNT(*) AS n, SUM(amount)::BIGINT AS amount FROM o GROUP BY day, channel, outcome
