WITH days AS {{ dim_dates }}
SELECT rental_id, coalesce(began.date_id, 19000101) AS rental_date_id,
       coalesce(ended.date_id, 19000101) AS return_date_id
FROM rental
LEFT JOIN days began ON began.fdate = (rental_date AT TIME ZONE 'UTC')::DATE
LEFT JOIN days ended ON ended.fdate = (return_date AT TIME ZONE 'UTC')::DATE
