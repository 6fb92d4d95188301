-- One profile per user, with scores by the fifth of spenders that lie strictly below.
WITH v AS (SELECT user_id, COUNT(DISTINCT visit_id) AS visits FROM url_visits GROUP BY user_id),
l AS (SELECT user_id, COUNT(DISTINCT CASE WHEN event_type = 'fail' THEN login_id END) AS failed_logins
      FROM login_log GROUP BY user_id),
s AS (SELECT user_id, COUNT(amount) AS spends, COALESCE(SUM(amount), 0)::BIGINT AS spent,
             MAX(CASE WHEN amount IS NOT NULL THEN proc_ts END) AS last_spend
      FROM spend_log GROUP BY user_id),
r AS (SELECT user_id, (1 + 5 * (RANK() OVER (ORDER BY last_spend) - 1) // COUNT(*) OVER ())::INTEGER AS recency_score,
             (1 + 5 * (RANK() OVER (ORDER BY spends) - 1) // COUNT(*) OVER ())::INTEGER AS frequency_score,
             (1 + 5 * (RANK() OVER (ORDER BY spent) - 1) // COUNT(*) OVER ())::INTEGER AS value_score
      FROM s WHERE spends > 0)
SELECT user_id, COALESCE(visits, 0) AS visits, COALESCE(failed_logins, 0) AS failed_logins,
       COALESCE(spends, 0) AS spends, COALESCE(spent, 0) AS spent, last_spend,
       recency_score, frequency_score, value_score
FROM v FULL JOIN l USING (user_id) FULL JOIN s USING (user_id) LEFT JOIN r USING (user_id)
