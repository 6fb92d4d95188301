-- Visits, spends and logins of every user as one event stream, copies kept.
SELECT 'visit' AS kind, visit_id AS id, user_id, ts AS event_ts FROM url_visits
UNION ALL SELECT 'spend', spend_id, user_id, proc_ts FROM spend_log
UNION ALL SELECT 'login', login_id, user_id, ts FROM login_log
