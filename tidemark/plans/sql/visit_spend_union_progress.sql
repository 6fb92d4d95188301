-- Merged visit/spend order with the smaller of the two sources' watermarks before each row.
WITH m AS (
  SELECT 'visit' AS source, 1 AS src, visit_id AS id, ts AS event_ts, proc_ts FROM url_visits
  UNION ALL
  SELECT 'spend', 0, spend_id, proc_ts, proc_ts FROM spend_log
), w AS (
  SELECT source, id, event_ts,
    MAX(CASE WHEN src = 1 THEN event_ts END) OVER o AS vmax,
    MAX(CASE WHEN src = 0 THEN event_ts END) OVER o AS smax
  FROM m
  WINDOW o AS (ORDER BY proc_ts, src, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source, id, event_ts,
       CASE WHEN vmax IS NOT NULL AND smax IS NOT NULL THEN least(vmax, smax) - INTERVAL 5001 MILLISECOND END AS watermark
FROM w
