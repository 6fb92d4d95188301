-- Per order id in either table: creations, payments and total paid.
WITH o AS (SELECT order_id, COUNT(*) FILTER (WHERE event_type = 'create') AS creates FROM order_log GROUP BY 1),
p AS (SELECT order_id, COUNT(*) AS payments, COALESCE(SUM(amount), 0) AS paid FROM payment_log GROUP BY 1)
SELECT COALESCE(o.order_id, p.order_id) AS order_id, COALESCE(o.creates, 0) AS creates,
       COALESCE(p.payments, 0) AS payments, COALESCE(p.paid, 0)::BIGINT AS paid_amount
FROM o FULL OUTER JOIN p ON o.order_id = p.order_id
