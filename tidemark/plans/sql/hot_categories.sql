-- Three most viewed categories per 1-hour window sliding by 5 minutes.
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM behavior_lines),
v AS (SELECT line_id, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
             to_timestamp(TRY_CAST(f[5] AS BIGINT)) AS ts
      FROM p WHERE len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]{1,11}')),
w AS (SELECT category_id, (floor(epoch_us(ts) / 300000000.0)::BIGINT - g) * 300000000 AS s
      FROM v, range(0, 12) t(g) WHERE behavior = 'pv'),
c AS (SELECT s, category_id, COUNT(*) AS views FROM w GROUP BY s, category_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY s ORDER BY views DESC, category_id) AS rank FROM c)
SELECT to_timestamp(0) + to_microseconds(s) AS window_start,
       to_timestamp(0) + to_microseconds(s + 3600000000) AS window_end,
       rank::INTEGER AS rank, category_id, views
FROM r WHERE rank <= 3
