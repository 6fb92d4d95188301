-- Users of each first-seen day who view pages again on later days.
WITH p AS (SELECT string_split(value, ',') AS f FROM behavior_lines),
d AS (SELECT DISTINCT f[1] AS user_id, floor(TRY_CAST(f[5] AS BIGINT) / 86400)::BIGINT AS d
      FROM p WHERE len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]{1,11}') AND f[4] = 'pv'),
c AS (SELECT user_id, MIN(d) AS first FROM d GROUP BY user_id),
sizes AS (SELECT first, COUNT(*) AS size FROM c GROUP BY first)
SELECT DATE '1970-01-01' + first::INTEGER AS cohort_day, (d - first)::INTEGER AS days_later, COUNT(*) AS users,
       COUNT(*) / ANY_VALUE(size) AS rate
FROM d JOIN c USING (user_id) JOIN sizes USING (first)
GROUP BY first, d
