-- Watermark (largest earlier event time - 5 s - 1 ms) met by each valid behaviour line.
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM behavior_lines),
v AS (SELECT line_id, to_timestamp(TRY_CAST(f[5] AS BIGINT)) AS ts
      FROM p WHERE len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]{1,11}')),
w AS (SELECT line_id, ts,
             MAX(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5001 MILLISECOND AS watermark
      FROM v)
SELECT line_id, ts, watermark, COALESCE(ts < watermark, false) AS late FROM w
