SELECT year(paid) || '-' || quarter(paid) AS "y-q", year(paid) || '-' || month(paid) AS "y-m",
       sum(amount)::DECIMAL(18, 2) AS takings
FROM (SELECT amount, payment_date AT TIME ZONE 'UTC' AS paid FROM payment)
GROUP BY ALL
