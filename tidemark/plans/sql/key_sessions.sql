-- Sessions per key split where the gap exceeds 10 seconds.
WITH p AS (SELECT line_id, string_split(rtrim(value, ' '), ' ') AS f FROM key_lines),
v AS (SELECT line_id, f[1] AS key, f[2] AS s FROM p WHERE len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?')),
k AS (SELECT line_id, key, (CASE WHEN s LIKE '-%' THEN -1 ELSE 1 END)
             * (regexp_extract(s, '^-?([0-9]+)', 1)::BIGINT * 1000
                + COALESCE(TRY_CAST(rpad(regexp_extract(s, '\.([0-9]+)', 1), 3, '0')[1:3] AS BIGINT), 0)) AS ms
      FROM v),
g AS (SELECT *, CASE WHEN LAG(ms) OVER (PARTITION BY key ORDER BY ms, line_id) IS NULL
                       OR ms - LAG(ms) OVER (PARTITION BY key ORDER BY ms, line_id) > 10000 THEN 1 ELSE 0 END AS brk FROM k),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY key ORDER BY ms, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT key, to_timestamp(0) + to_milliseconds(MIN(ms)) AS session_start,
       to_timestamp(0) + to_milliseconds(MAX(ms) + 10000) AS session_end, COUNT(*) AS n
FROM s GROUP BY key, sid
