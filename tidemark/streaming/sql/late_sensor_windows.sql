-- Sliding 5 s / 2 s counts per sensor with 5 s allowed lateness: first firings,
-- updates by late readings, and readings diverted after expiry.
WITH k AS (SELECT reading_id, sensor_id, epoch_ms(ts) AS ms FROM sensor_readings),
w AS (SELECT reading_id, sensor_id, ms,
             MAX(ms) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm,
             floor(ms / 2000.0)::BIGINT * 2000 + 5000 AS last_end
      FROM k),
d AS (SELECT *, wm IS NOT NULL AND wm >= last_end - 1 + 5000 AS diverted FROM w),
x AS (SELECT reading_id, sensor_id, ms, wm, (floor(ms / 2000.0)::BIGINT - g) * 2000 AS st
      FROM d, range(0, 3) t(g) WHERE NOT diverted),
c AS (SELECT *, wm IS NULL OR wm < st + 5000 - 1 AS on_time FROM x WHERE ms >= st AND ms < st + 5000),
u AS (SELECT *, NOT on_time AND wm < st + 5000 - 1 + 5000 AS upd FROM c),
g AS (SELECT *,
             SUM(CASE WHEN on_time THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id, st) AS c0,
             SUM(CASE WHEN upd THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id, st ORDER BY reading_id
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k_up
      FROM u WHERE on_time OR upd)
SELECT 'first' AS kind, sensor_id, to_timestamp(0) + to_milliseconds(st) AS window_start,
       to_timestamp(0) + to_milliseconds(st + 5000) AS window_end, c0::BIGINT AS n, NULL::BIGINT AS reading_id
FROM (SELECT DISTINCT sensor_id, st, c0 FROM g WHERE c0 > 0)
UNION ALL
SELECT CASE WHEN c0 = 0 AND k_up = 1 THEN 'first' ELSE 'update' END, sensor_id, to_timestamp(0) + to_milliseconds(st),
       to_timestamp(0) + to_milliseconds(st + 5000), (c0 + k_up)::BIGINT, reading_id
FROM g WHERE upd
UNION ALL
SELECT 'diverted', sensor_id, NULL, NULL, NULL, reading_id FROM d WHERE diverted
