-- Hourly traffic per page, made from all visits at once; a delivery is a day of receipt.
WITH v AS (SELECT DISTINCT visit_id, url, user_id, date_trunc('hour', ts) AS hour_start, proc_ts::DATE AS load
           FROM url_visits WHERE url IS NOT NULL),
f AS (SELECT *, MIN(load) OVER (PARTITION BY url, hour_start) AS first_load FROM v)
SELECT url, hour_start, COUNT(*) AS visits, COUNT(DISTINCT user_id) AS users,
       COUNT(*) FILTER (load > first_load) AS late_visits, first_load, MAX(load) AS last_load
FROM f GROUP BY url, hour_start, first_load
