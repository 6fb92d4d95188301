-- Non-null URL visits per user (distinct visit ids).
SELECT user_id, COUNT(DISTINCT visit_id) FILTER (WHERE url IS NOT NULL) AS cnt FROM url_visits GROUP BY user_id
