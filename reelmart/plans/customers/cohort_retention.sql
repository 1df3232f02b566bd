WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', rental_date AT TIME ZONE 'UTC') AS rented,
           min(rented) OVER (PARTITION BY customer_id) AS cohort
    FROM rental SEMI JOIN customer_account USING (customer_id)
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, rented)::INT AS months_since, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention
FROM active JOIN sizes USING (cohort)
GROUP BY cohort, rented, cohort_size
