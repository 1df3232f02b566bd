WITH charged AS (
    SELECT customer_id, sum(rental_rate) AS rates, sum(overdue) // 86400000000 AS days_late
    FROM {{ priced_rentals }}
    WHERE rental_date <= TIMESTAMPTZ '2022-07-01 00:00:00+00'
    GROUP BY customer_id
), received AS (
    SELECT customer_id, sum(amount) AS amounts FROM payment
    WHERE payment_date <= TIMESTAMPTZ '2022-07-01 00:00:00+00'
    GROUP BY customer_id
)
SELECT customer_id, coalesce(rates, 0)::DECIMAL(18, 2) AS rental_fees,
       coalesce(days_late, 0)::DECIMAL(18, 2) AS late_fees,
       coalesce(amounts, 0)::DECIMAL(18, 2) AS paid,
       (rental_fees + late_fees - paid)::DECIMAL(18, 2) AS balance
FROM customer_account LEFT JOIN charged USING (customer_id) LEFT JOIN received USING (customer_id)
