-- Five-second tumbling counts per sensor, diverting readings whose window had fired.
WITH w AS (
  SELECT reading_id, sensor_id,
         time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
         time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS window_end,
         MAX(marker) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM sensor_readings
), c AS (
  SELECT *, COALESCE(window_end - INTERVAL 1 MILLISECOND <= watermark, false) AS diverted FROM w
)
SELECT 'count' AS kind, sensor_id, window_start, window_end, COUNT(*) AS n, NULL::BIGINT AS reading_id
FROM c WHERE NOT diverted GROUP BY sensor_id, window_start, window_end
UNION ALL
SELECT 'diverted', sensor_id, window_start, window_end, NULL::BIGINT, reading_id FROM c WHERE diverted
