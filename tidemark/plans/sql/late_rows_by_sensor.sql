-- Readings per sensor and hour, and those behind the largest earlier marker.
WITH w AS (SELECT sensor_id, ts,
                  MAX(marker) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
           FROM sensor_readings)
SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, COUNT(*) AS readings,
       COUNT(CASE WHEN ts < wm THEN 1 END) AS late,
       MAX(CASE WHEN ts < wm THEN epoch_us(wm) - epoch_us(ts) END) // 1000 AS max_lag_ms
FROM w GROUP BY ALL
