SELECT last_day(return_date AT TIME ZONE 'UTC') AS month_end, count(*) AS loans
FROM rental
GROUP BY ALL
