-- 1, 2 or 3 numbered copies of valid lines whose behaviour is pv, cart or fav.
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM behavior_lines),
v AS (SELECT line_id, f[4] AS behavior FROM p WHERE len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]{1,11}'))
SELECT line_id, c::INTEGER AS copy, behavior
FROM v, range(1, 4) t(c)
WHERE c <= CASE behavior WHEN 'pv' THEN 1 WHEN 'cart' THEN 2 WHEN 'fav' THEN 3 ELSE 0 END
