-- Distinct visits per user and non-null URL.
SELECT user_id, url, COUNT(DISTINCT visit_id) AS visits FROM url_visits WHERE url IS NOT NULL GROUP BY 1, 2
