-- Running count of each token in (line_id, position) order.
SELECT line_id, pos, token AS word,
       COUNT(*) OVER (PARTITION BY token ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM (
  SELECT line_id, (pos - 1)::INTEGER AS pos, token
  FROM (
    SELECT line_id, UNNEST(toks) AS token, UNNEST(generate_series(1, len(toks))) AS pos
    FROM (
      SELECT line_id,
             CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(value, ' '), ' ') END AS toks
      FROM word_lines
    )
  )
)
