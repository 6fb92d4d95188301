-- Three most visited URLs per event-time hour (distinct visit ids, ties by URL).
WITH c AS (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, url, COUNT(DISTINCT visit_id) AS visits
           FROM url_visits WHERE url IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY window_start ORDER BY visits DESC, url) AS rank FROM c)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, rank::INTEGER AS rank, url, visits
FROM r WHERE rank <= 3
