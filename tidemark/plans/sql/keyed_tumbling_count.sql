-- Valid key lines per key and 5-second tumbling window.
WITH p AS (SELECT line_id, string_split(rtrim(value, ' '), ' ') AS f FROM key_lines),
v AS (SELECT line_id, f[1] AS key, f[2] AS s FROM p WHERE len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?')),
k AS (SELECT line_id, key, (CASE WHEN s LIKE '-%' THEN -1 ELSE 1 END)
             * (regexp_extract(s, '^-?([0-9]+)', 1)::BIGINT * 1000
                + COALESCE(TRY_CAST(rpad(regexp_extract(s, '\.([0-9]+)', 1), 3, '0')[1:3] AS BIGINT), 0)) AS ms
      FROM v)
SELECT key, to_timestamp(0) + to_milliseconds(floor(ms / 5000.0)::BIGINT * 5000) AS window_start,
       to_timestamp(0) + to_milliseconds(floor(ms / 5000.0)::BIGINT * 5000 + 5000) AS window_end, COUNT(*) AS n
FROM k GROUP BY 1, 2, 3
