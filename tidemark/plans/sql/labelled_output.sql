-- Every spend row tagged with the label 'spend'.
SELECT spend_id, user_id, amount, proc_ts, 'spend' AS label FROM spend_log
