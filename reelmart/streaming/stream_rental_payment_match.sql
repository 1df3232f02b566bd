SELECT DISTINCT r.rental_id, rental_date, r.customer_id, payment_id, payment_date, amount
FROM rental r
LEFT JOIN payment p ON p.rental_id = r.rental_id
                   AND payment_date BETWEEN rental_date AND rental_date + INTERVAL 1 HOUR
