SELECT * EXCLUDE (last_changed) REPLACE (
    if(last_changed IS NULL, last_update, TIMESTAMPTZ '2022-08-03 00:00:00+00') AS last_update
)
FROM {{ updated_customers }}
