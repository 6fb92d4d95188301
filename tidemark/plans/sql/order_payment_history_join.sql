-- All (order event, payment) pairs sharing an order id.
SELECT o.event_id, p.payment_id, o.order_id, o.event_type, p.channel
FROM order_log o JOIN payment_log p ON o.order_id = p.order_id
