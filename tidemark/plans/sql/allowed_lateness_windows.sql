-- Sliding 5 s / 2 s windows per key with 5 s allowed lateness: on-time
-- firings, per-line update firings and lines diverted after expiry.
WITH p AS (SELECT line_id, string_split(rtrim(value, ' '), ' ') AS f FROM key_lines),
v AS (SELECT line_id, f[1] AS key, f[2] AS s FROM p
      WHERE len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?')),
k AS (SELECT line_id, key,
             (CASE WHEN s LIKE '-%' THEN -1 ELSE 1 END)
             * (regexp_extract(s, '^-?([0-9]+)', 1)::BIGINT * 1000
                + COALESCE(TRY_CAST(rpad(regexp_extract(s, '\.([0-9]+)', 1), 3, '0')[1:3] AS BIGINT), 0)) AS ms
      FROM v),
w AS (SELECT line_id, key, ms,
             MAX(ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm,
             floor(ms / 2000.0)::BIGINT * 2000 + 5000 AS last_end
      FROM k),
d AS (SELECT *, wm IS NOT NULL AND wm >= last_end - 1 + 5000 AS diverted FROM w),
x AS (SELECT line_id, key, ms, wm, (floor(ms / 2000.0)::BIGINT - g) * 2000 AS st
      FROM d, range(0, 3) t(g) WHERE NOT diverted),
c AS (SELECT *, wm IS NULL OR wm < st + 5000 - 1 AS on_time FROM x WHERE ms >= st AND ms < st + 5000),
u AS (SELECT *, NOT on_time AND wm < st + 5000 - 1 + 5000 AS upd FROM c),
g AS (SELECT *,
             SUM(CASE WHEN on_time THEN 1 ELSE 0 END) OVER (PARTITION BY key, st) AS c0,
             SUM(CASE WHEN upd THEN 1 ELSE 0 END) OVER (PARTITION BY key, st ORDER BY line_id
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k_up
      FROM u WHERE on_time OR upd)
SELECT key, to_timestamp(0) + to_milliseconds(st) AS window_start, to_timestamp(0) + to_milliseconds(st + 5000) AS window_end,
       'first' AS kind, c0::BIGINT AS n, NULL::BIGINT AS line_id
FROM (SELECT DISTINCT key, st, c0 FROM g WHERE c0 > 0)
UNION ALL
SELECT key, to_timestamp(0) + to_milliseconds(st), to_timestamp(0) + to_milliseconds(st + 5000),
       CASE WHEN c0 = 0 AND k_up = 1 THEN 'first' ELSE 'update' END, (c0 + k_up)::BIGINT, line_id
FROM g WHERE upd
UNION ALL
SELECT key, NULL, NULL, 'diverted', NULL, line_id FROM d WHERE diverted
