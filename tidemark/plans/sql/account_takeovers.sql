-- Successful logins directly after three or more failures, with the spends of the hour after.
WITH a AS (SELECT DISTINCT login_id, user_id, event_type, ts FROM login_log),
r AS (SELECT *, COUNT(CASE WHEN event_type IS DISTINCT FROM 'fail' THEN 1 END)
                OVER (PARTITION BY user_id ORDER BY ts, login_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
      FROM a),
f AS (SELECT user_id, run, COUNT(*) AS fails, MIN(ts) AS attack_start FROM r WHERE event_type = 'fail'
      GROUP BY user_id, run HAVING COUNT(*) >= 3),
t AS (SELECT login_id, user_id, ts, fails, attack_start FROM r JOIN f USING (user_id, run) WHERE event_type = 'success')
SELECT t.login_id, t.user_id, t.ts, t.fails, t.attack_start, COUNT(s.spend_id) AS spends, SUM(s.amount)::BIGINT AS spent
FROM t LEFT JOIN spend_log s ON s.user_id = t.user_id AND s.proc_ts BETWEEN t.ts AND t.ts + INTERVAL 1 HOUR
GROUP BY ALL
