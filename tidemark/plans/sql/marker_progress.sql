-- Producer-marker watermark met by each reading (largest earlier marker).
SELECT reading_id, ts, watermark, COALESCE(ts < watermark, false) AS late
FROM (SELECT reading_id, ts,
             MAX(marker) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
      FROM sensor_readings)
