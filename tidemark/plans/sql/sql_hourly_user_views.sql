-- Per user and hour holding a visit: visits with a non-null URL.
SELECT user_id, COUNT(DISTINCT visit_id) FILTER (WHERE url IS NOT NULL) AS cnt,
       time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end
FROM url_visits GROUP BY user_id, 3, 4
