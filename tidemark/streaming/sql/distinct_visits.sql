-- One row per visit_id (redelivered copies are identical).
SELECT DISTINCT ON (visit_id) visit_id, user_id, url, ts, proc_ts FROM url_visits ORDER BY visit_id
