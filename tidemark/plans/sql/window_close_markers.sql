-- One marker per non-empty 60 s / 3 s window, due 1 s after its end.
WITH w AS (SELECT url, visit_id, (floor(epoch_us(ts) / 3000000.0)::BIGINT - g) * 3000000 AS s
           FROM url_visits, range(0, 20) t(g) WHERE url IS NOT NULL)
SELECT to_timestamp(0) + to_microseconds(s) AS window_start,
       to_timestamp(0) + to_microseconds(s + 60000000) AS window_end,
       to_timestamp(0) + to_microseconds(s + 61000000) AS fire_at,
       COUNT(DISTINCT url) AS urls, COUNT(DISTINCT visit_id) AS visits
FROM w GROUP BY s
