-- Cumulative spend per user in spend_id order; null amounts add nothing.
SELECT spend_id, user_id, amount,
       COALESCE(SUM(amount) OVER (PARTITION BY user_id ORDER BY spend_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS running_total
FROM spend_log
