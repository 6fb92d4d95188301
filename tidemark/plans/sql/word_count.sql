-- Occurrences of every space-separated token over all word lines.
SELECT token AS word, COUNT(*) AS n
FROM (
  SELECT UNNEST(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS token
  FROM word_lines
)
GROUP BY token
