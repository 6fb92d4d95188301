-- Distinct (key, event time + 5 s) follow-ups of valid key lines.
WITH p AS (SELECT line_id, string_split(rtrim(value, ' '), ' ') AS f FROM key_lines),
v AS (SELECT f[1] AS key, f[2] AS s FROM p WHERE len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?'))
SELECT DISTINCT key,
       to_timestamp(0) + to_milliseconds((CASE WHEN s LIKE '-%' THEN -1 ELSE 1 END)
         * (regexp_extract(s, '^-?([0-9]+)', 1)::BIGINT * 1000
            + COALESCE(TRY_CAST(rpad(regexp_extract(s, '\.([0-9]+)', 1), 3, '0')[1:3] AS BIGINT), 0)) + 5000) AS fire_at
FROM v
