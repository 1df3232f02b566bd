WITH paid_days AS (
    SELECT DISTINCT (payment_date AT TIME ZONE 'UTC')::DATE AS fdate FROM payment
    WHERE year(fdate) BETWEEN 2022 AND 2025
), store_days AS (
    SELECT lookup_id AS store_id, unnest((
        SELECT generate_series(min(fdate), max(fdate), INTERVAL 1 DAY) FROM paid_days
    ))::DATE AS fdate
    FROM lookup WHERE kind = 'store'
), sales AS (
    SELECT store_id, (payment_date AT TIME ZONE 'UTC')::DATE AS paid_on, sum(amount) AS amount
    FROM {{ copy_payments }}
    WHERE year(paid_on) BETWEEN 2022 AND 2025
    GROUP BY ALL
)
SELECT d.store_id, fdate,
       sum(if(paid_on = fdate, amount, 0))::DECIMAL(18, 2) AS sales,
       sum(if(paid_on > fdate - 7, amount, 0))::DECIMAL(18, 2) AS sales_7_days,
       sum(if(paid_on >= date_trunc('month', fdate), amount, 0))::DECIMAL(18, 2) AS month_to_date
FROM store_days d
LEFT JOIN sales s ON s.store_id = d.store_id AND paid_on BETWEEN fdate - 31 AND fdate
GROUP BY ALL
