-- Non-empty path segments of every distinct visit's URL with 0-based positions.
WITH v AS (SELECT DISTINCT ON (visit_id) visit_id, url FROM url_visits WHERE url IS NOT NULL ORDER BY visit_id),
s AS (SELECT visit_id, list_filter(string_split(split_part(url, '?', 1), '/'), lambda x: x <> '') AS segs FROM v)
SELECT visit_id, (i - 1)::INTEGER AS pos, segs[i] AS segment
FROM s, LATERAL (SELECT UNNEST(generate_series(1, len(segs))) AS i)
