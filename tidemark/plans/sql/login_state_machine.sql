-- Alerts at the third and every further consecutive failed login per user.
WITH a AS (SELECT DISTINCT ON (login_id) login_id, user_id, event_type, ts FROM login_log ORDER BY login_id),
r AS (SELECT *, COALESCE(event_type = 'fail', false) AS f,
             SUM(CASE WHEN COALESCE(event_type = 'fail', false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY user_id ORDER BY ts, login_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM a),
s AS (SELECT *, COUNT(*) FILTER (WHERE f) OVER (PARTITION BY user_id, run ORDER BY ts, login_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fails
      FROM r)
SELECT user_id, login_id, ts, fails FROM s WHERE f AND fails >= 3
