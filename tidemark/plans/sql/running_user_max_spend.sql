-- Largest non-null spend so far per user in spend_id order.
SELECT spend_id, user_id, amount,
       MAX(amount) OVER (PARTITION BY user_id ORDER BY spend_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_max
FROM spend_log
