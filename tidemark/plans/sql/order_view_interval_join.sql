-- Buys paired with the same user's views from 10 minutes before to 5 minutes after.
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM behavior_lines),
v AS (SELECT line_id, f[1] AS user_id, f[2] AS item_id, f[4] AS behavior, to_timestamp(TRY_CAST(f[5] AS BIGINT)) AS ts
      FROM p WHERE len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]{1,11}'))
SELECT b.line_id AS buy_line_id, w.line_id AS view_line_id, b.user_id, b.ts AS buy_ts, w.ts AS view_ts,
       w.item_id AS view_item_id
FROM v b JOIN v w ON b.user_id = w.user_id
 AND w.ts BETWEEN b.ts - INTERVAL 10 MINUTE AND b.ts + INTERVAL 5 MINUTE
WHERE b.behavior = 'buy' AND w.behavior = 'pv'
