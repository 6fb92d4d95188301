-- One row per key line: key and millisecond event time when valid, else the error.
WITH p AS (SELECT line_id, string_split(rtrim(value, ' '), ' ') AS f FROM key_lines),
c AS (SELECT line_id, f, len(f) >= 2 AS enough,
             len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?') AS ok FROM p)
SELECT line_id, CASE WHEN ok THEN f[1] END AS key,
       CASE WHEN ok THEN to_timestamp(0) + to_milliseconds((CASE WHEN f[2] LIKE '-%' THEN -1 ELSE 1 END)
         * (regexp_extract(f[2], '^-?([0-9]+)', 1)::BIGINT * 1000
            + COALESCE(TRY_CAST(rpad(regexp_extract(f[2], '\.([0-9]+)', 1), 3, '0')[1:3] AS BIGINT), 0))) END AS ts,
       CASE WHEN ok THEN NULL WHEN enough THEN 'bad_seconds' ELSE 'bad_line' END AS error
FROM c
