-- Per user, a map of URL to distinct visits.
WITH c AS (SELECT user_id, url, COUNT(DISTINCT visit_id) AS visits FROM url_visits WHERE url IS NOT NULL GROUP BY 1, 2)
SELECT user_id, map_from_entries(list({'k': url, 'v': visits})) AS urls FROM c GROUP BY user_id
