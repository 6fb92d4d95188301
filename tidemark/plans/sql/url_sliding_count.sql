-- Distinct visits per URL in 60-second windows sliding every 3 seconds.
WITH w AS (SELECT url, visit_id, (floor(epoch_us(ts) / 3000000.0)::BIGINT - g) * 3000000 AS s
           FROM url_visits, range(0, 20) t(g) WHERE url IS NOT NULL)
SELECT url, to_timestamp(0) + to_microseconds(s) AS window_start,
       to_timestamp(0) + to_microseconds(s + 60000000) AS window_end, COUNT(DISTINCT visit_id) AS visits
FROM w GROUP BY url, s
