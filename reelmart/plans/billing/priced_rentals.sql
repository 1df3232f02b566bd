-- Times are in microseconds.
SELECT r.*, film_id, rental_rate, replacement_cost, rental_duration * 86400000000 AS allowed,
       greatest(epoch_us(return_date) - epoch_us(rental_date) - allowed, 0) AS overdue
FROM rental r JOIN inventory USING (inventory_id) JOIN film USING (film_id)
