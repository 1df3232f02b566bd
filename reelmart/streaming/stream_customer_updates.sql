SELECT * EXCLUDE (last_changed) REPLACE (coalesce(last_changed, last_update) AS last_update)
FROM {{ updated_customers }}
