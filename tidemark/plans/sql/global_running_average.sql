-- Running sum, count and mean of all sensor values in reading_id order.
SELECT reading_id,
       COALESCE(SUM(value) OVER w, 0)::BIGINT AS running_sum,
       COUNT(value) OVER w AS running_count,
       CASE WHEN COUNT(value) OVER w > 0 THEN (SUM(value) OVER w)::DOUBLE / COUNT(value) OVER w END AS running_avg
FROM sensor_readings
WINDOW w AS (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
