-- Readings labelled late against the largest earlier ts minus 1 ms.
SELECT reading_id, sensor_id, value, ts, COALESCE(ts < watermark, false) AS late
FROM (SELECT *, MAX(ts) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 1 MILLISECOND AS watermark
      FROM sensor_readings)
