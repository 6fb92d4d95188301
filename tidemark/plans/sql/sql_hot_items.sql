-- Hot items with window bounds formatted as 'yyyy-MM-dd HH:mm:ss' text.
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM behavior_lines),
v AS (SELECT line_id, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
             to_timestamp(TRY_CAST(f[5] AS BIGINT)) AS ts
      FROM p WHERE len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]{1,11}')),
w AS (SELECT item_id, (floor(epoch_us(ts) / 300000000.0)::BIGINT - g) * 300000000 AS s
      FROM v, range(0, 12) t(g) WHERE behavior = 'pv'),
c AS (SELECT s, item_id, COUNT(*) AS ct FROM w GROUP BY s, item_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY s ORDER BY ct DESC, item_id) AS rn FROM c)
SELECT item_id, ct,
       strftime(make_timestamp(s), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp(s + 3600000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       rn::INTEGER AS rn
FROM r WHERE rn < 4
