SELECT year(paid)::INT AS "year", quarter(paid)::INT AS "quarter", month(paid)::INT AS "month",
       day(paid)::INT AS "day", (isodow(paid) - 1)::INT AS dow,
       sum(amount)::DECIMAL(18, 2) AS takings
FROM (SELECT amount, payment_date AT TIME ZONE 'UTC' AS paid FROM payment)
GROUP BY ALL
