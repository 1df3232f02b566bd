WITH events AS (
    SELECT staff_id, rental_date AS happened, customer_id, NULL AS amount FROM rental
    UNION ALL
    SELECT staff_id, payment_date, NULL, amount FROM payment
)
SELECT staff_id, strftime(happened AT TIME ZONE 'UTC', '%Y-%m') AS activity_month,
       first_name || ' ' || last_name AS name,
       count(customer_id) AS rentals, count(DISTINCT customer_id) AS customers_served,
       count(amount) AS payments, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_taken
FROM events LEFT JOIN staff USING (staff_id)
GROUP BY ALL
