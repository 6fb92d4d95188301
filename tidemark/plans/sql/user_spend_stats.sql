-- Per user: count, total and mean of non-null spends.
SELECT user_id, COUNT(amount) AS n, COALESCE(SUM(amount), 0)::BIGINT AS total,
       CASE WHEN COUNT(amount) > 0 THEN SUM(amount)::DOUBLE / COUNT(amount) END AS mean
FROM spend_log GROUP BY user_id
