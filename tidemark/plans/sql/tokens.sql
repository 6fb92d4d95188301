-- Space-separated tokens of every word line with 0-based positions:
-- trailing spaces dropped; a line of only spaces has no tokens.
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
