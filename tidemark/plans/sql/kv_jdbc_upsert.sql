-- Latest value (null kept) per key of at most 10 characters, by update_id.
SELECT k, v FROM (
  SELECT k, v, ROW_NUMBER() OVER (PARTITION BY k ORDER BY update_id DESC) AS rn
  FROM kv_updates WHERE length(k) <= 10
) WHERE rn = 1
