-- Distinct visits per user in 5-second windows of proc_ts.
SELECT user_id, time_bucket(INTERVAL 5 SECOND, proc_ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, proc_ts) + INTERVAL 5 SECOND AS window_end, COUNT(DISTINCT visit_id) AS views
FROM url_visits GROUP BY 1, 2, 3
