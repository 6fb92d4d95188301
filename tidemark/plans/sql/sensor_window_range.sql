-- Per sensor and 5-second window: readings and max - min of their values.
SELECT sensor_id, time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS window_end,
       COUNT(*) AS n, (MAX(value) - MIN(value))::BIGINT AS value_range
FROM sensor_readings GROUP BY 1, 2, 3
