WITH routed AS (
    SELECT *, last_day(payment_date AT TIME ZONE 'UTC') AS month_end,
           month_end BETWEEN DATE '2022-01-31' AND DATE '2022-07-31' AS allowed
    FROM payment
)
SELECT if(allowed, strftime(month_end, '%Y-%m'), 'rejected') AS payment_month,
       if(allowed, month_end, NULL) AS last_day, count(*) AS payments,
       sum(amount)::DECIMAL(18, 2) AS total_amount,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment
FROM routed
GROUP BY ALL
