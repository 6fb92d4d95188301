-- Readings split into 'late' (behind the marker watermark) and 'main'.
SELECT reading_id, sensor_id, value, ts,
       CASE WHEN COALESCE(ts < watermark, false) THEN 'late' ELSE 'main' END AS status
FROM (SELECT *, MAX(marker) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
      FROM sensor_readings)
