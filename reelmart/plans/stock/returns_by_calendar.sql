WITH days AS {{ dim_dates }}
SELECT coalesce(began."y-m", '1900-1') AS rental_month,
       coalesce(ended."y-m", '1900-1') AS return_month,
       coalesce(ended.dow_name, 'Monday') AS return_dow_name, count(*) AS rentals,
       avg((epoch_us(return_date) - epoch_us(rental_date)) / 86400e6) AS mean_days_kept
FROM rental
LEFT JOIN days began ON began.fdate = (rental_date AT TIME ZONE 'UTC')::DATE
LEFT JOIN days ended ON ended.fdate = (return_date AT TIME ZONE 'UTC')::DATE
GROUP BY ALL
