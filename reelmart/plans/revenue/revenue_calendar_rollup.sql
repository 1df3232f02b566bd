WITH dated AS (
    SELECT customer_id, amount, (payment_date AT TIME ZONE 'UTC')::DATE AS paid_on,
           if(year(paid_on) BETWEEN 2022 AND 2025, paid_on, DATE '1900-01-01') AS fdate
    FROM payment
)
SELECT CASE WHEN "y-m" IS NOT NULL THEN 'month' WHEN "y-q" IS NOT NULL THEN 'quarter'
            WHEN "year" IS NOT NULL THEN 'year' ELSE 'total' END AS "level",
       coalesce("y-m", "y-q", "year"::VARCHAR, 'all') AS period,
       count(*) AS payments, count(DISTINCT customer_id) AS customers,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_sales
FROM dated JOIN {{ dim_dates }} USING (fdate)
GROUP BY ROLLUP ("year", "y-q", "y-m")
