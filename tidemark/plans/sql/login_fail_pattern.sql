-- Three consecutive failed logins per user in (ts, login_id) order; matches may overlap.
WITH a AS (SELECT DISTINCT ON (login_id) login_id, user_id, event_type, ts FROM login_log ORDER BY login_id),
o AS (SELECT user_id, login_id, ts, COALESCE(event_type = 'fail', false) AS f,
             LAG(login_id, 1) OVER w AS id1, LAG(login_id, 2) OVER w AS id2,
             LAG(ts, 1) OVER w AS ts1, LAG(ts, 2) OVER w AS ts2,
             LAG(COALESCE(event_type = 'fail', false), 1) OVER w AS f1,
             LAG(COALESCE(event_type = 'fail', false), 2) OVER w AS f2
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id))
SELECT user_id, id2 AS first_id, id1 AS second_id, login_id AS third_id, ts2 AS first_ts, ts1 AS second_ts, ts AS third_ts
FROM o WHERE f AND f1 AND f2
