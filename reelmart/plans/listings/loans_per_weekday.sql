SELECT monthname(rental_date AT TIME ZONE 'UTC') AS month_name,
       dayname(rental_date AT TIME ZONE 'UTC') AS dow_name, count(*) AS loans
FROM rental
GROUP BY ALL
