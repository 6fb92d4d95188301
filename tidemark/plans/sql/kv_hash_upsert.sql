-- Latest non-null value per key as decimal text, by update_id.
SELECT k AS field, arg_max(v, update_id)::VARCHAR AS value FROM kv_updates WHERE v IS NOT NULL GROUP BY k
