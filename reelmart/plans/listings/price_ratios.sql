SELECT film_id, rental_rate::DOUBLE / nullif(rental_duration, 0) AS "price per day",
       replacement_cost::DOUBLE / nullif(rental_rate, 0) AS "break-even loans"
FROM film
