SELECT customer_id, rental_date AS booked, rental_rate::DECIMAL(8, 2) AS fee, NULL AS paid
FROM {{ priced_rentals }}
UNION ALL
SELECT customer_id, payment_date, NULL, amount::DECIMAL(8, 2) FROM payment
