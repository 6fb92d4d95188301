-- Total, count and mean of non-null spend per user in 5-second proc_ts windows.
SELECT user_id, time_bucket(INTERVAL 5 SECOND, proc_ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, proc_ts) + INTERVAL 5 SECOND AS window_end,
       SUM(amount)::BIGINT AS total, COUNT(amount) AS n, SUM(amount)::DOUBLE / COUNT(amount) AS avg
FROM spend_log WHERE amount IS NOT NULL GROUP BY 1, 2, 3
