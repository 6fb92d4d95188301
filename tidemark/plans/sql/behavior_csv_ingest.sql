-- One row per behaviour line: typed fields when valid, else nulls and the error.
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM behavior_lines),
c AS (SELECT line_id, f, len(f) >= 5 AS enough,
             len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]{1,11}') AS ok FROM p)
SELECT line_id,
       CASE WHEN ok THEN f[1] END AS user_id, CASE WHEN ok THEN f[2] END AS item_id,
       CASE WHEN ok THEN f[3] END AS category_id, CASE WHEN ok THEN f[4] END AS behavior,
       CASE WHEN ok THEN to_timestamp(TRY_CAST(f[5] AS BIGINT)) END AS ts,
       CASE WHEN ok THEN NULL WHEN enough THEN 'bad_timestamp' ELSE 'bad_line' END AS error
FROM c
