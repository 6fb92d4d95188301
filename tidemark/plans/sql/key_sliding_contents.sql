-- On-time key lines per key and 5 s window sliding by 2 s, with their sorted times.
WITH p AS (SELECT line_id, string_split(rtrim(value, ' '), ' ') AS f FROM key_lines),
v AS (SELECT line_id, f[1] AS key, f[2] AS s FROM p
      WHERE len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?')),
k AS (SELECT line_id, key,
             (CASE WHEN s LIKE '-%' THEN -1 ELSE 1 END)
             * (regexp_extract(s, '^-?([0-9]+)', 1)::BIGINT * 1000
                + COALESCE(TRY_CAST(rpad(regexp_extract(s, '\.([0-9]+)', 1), 3, '0')[1:3] AS BIGINT), 0)) AS ms
      FROM v),
w AS (SELECT line_id, key, ms,
             MAX(ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm
      FROM k),
a AS (SELECT key, ms FROM w WHERE wm IS NULL OR ms >= wm),
x AS (SELECT key, ms, (floor(ms / 2000.0)::BIGINT - g) * 2000 AS s
      FROM a, range(0, 3) t(g))
SELECT key, to_timestamp(0) + to_milliseconds(s) AS window_start,
       to_timestamp(0) + to_milliseconds(s + 5000) AS window_end,
       COUNT(*) AS n,
       list_sort(list(to_timestamp(0) + to_milliseconds(ms))) AS times
FROM x WHERE ms >= s AND ms < s + 5000
GROUP BY key, s
