-- Visits whose URL equals the rule in force at their time ('' before any rule).
WITH v AS (SELECT DISTINCT ON (visit_id) visit_id, user_id, url, ts FROM url_visits ORDER BY visit_id),
m AS (
  SELECT v.visit_id, v.user_id, v.url, v.ts,
         (SELECT r.rule_id FROM url_rules r WHERE r.ts <= v.ts ORDER BY r.ts DESC, r.rule_id DESC LIMIT 1) AS rule_id
  FROM v
)
SELECT m.visit_id, m.user_id, m.url, m.ts, m.rule_id
FROM m LEFT JOIN url_rules r ON r.rule_id = m.rule_id
WHERE m.url = COALESCE(r.url, '')
