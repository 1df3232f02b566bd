SELECT DISTINCT * EXCLUDE (line_id, file_name),
       strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') AS payment_month
FROM {{ ingest_payment_extracts }}
