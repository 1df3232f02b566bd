SELECT store_id, (payment_date AT TIME ZONE 'UTC')::DATE AS fdate, count(*) AS payments,
       sum(amount)::DECIMAL(18, 2) AS total_sales
FROM {{ copy_payments }}
GROUP BY ALL
