-- Per event-time hour: valid behaviour lines, late ones and the largest lag in ms.
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM behavior_lines),
v AS (SELECT line_id, to_timestamp(TRY_CAST(f[5] AS BIGINT)) AS ts
      FROM p WHERE len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]{1,11}')),
w AS (SELECT line_id, ts,
             MAX(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5001 MILLISECOND AS watermark
      FROM v)
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE ts < watermark) AS late,
       MAX(epoch_ms(watermark) - epoch_ms(ts)) FILTER (WHERE ts < watermark) AS max_lag_ms
FROM w GROUP BY 1
