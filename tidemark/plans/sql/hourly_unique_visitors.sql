-- Distinct page-view users per event-time hour.
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM behavior_lines),
v AS (SELECT line_id, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
             to_timestamp(TRY_CAST(f[5] AS BIGINT)) AS ts
      FROM p WHERE len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]{1,11}'))
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       COUNT(DISTINCT user_id) AS uv
FROM v WHERE behavior = 'pv' GROUP BY 1, 2
