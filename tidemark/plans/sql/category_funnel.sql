-- Viewers, carters and buyers per category, each step no earlier than the one before.
WITH p AS (SELECT string_split(value, ',') AS f FROM behavior_lines),
v AS (SELECT f[1] AS user_id, f[3] AS category_id, f[4] AS behavior, TRY_CAST(f[5] AS BIGINT) AS s
      FROM p WHERE len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]{1,11}')),
viewed AS (SELECT category_id, user_id, MIN(s) AS s FROM v WHERE behavior = 'pv' GROUP BY ALL),
carted AS (SELECT v.category_id, v.user_id, MIN(v.s) AS s FROM v JOIN viewed USING (category_id, user_id)
           WHERE v.behavior = 'cart' AND v.s >= viewed.s GROUP BY ALL),
bought AS (SELECT DISTINCT v.category_id, v.user_id FROM v JOIN carted USING (category_id, user_id)
           WHERE v.behavior = 'buy' AND v.s >= carted.s)
SELECT category_id, COUNT(*) AS viewers, COUNT(carted.user_id) AS carters, COUNT(bought.user_id) AS buyers,
       COUNT(bought.user_id) / COUNT(*) AS buy_rate
FROM viewed LEFT JOIN carted USING (category_id, user_id) LEFT JOIN bought USING (category_id, user_id)
GROUP BY category_id
