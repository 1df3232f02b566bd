SELECT rental_id, customer_id, film.film_id, rental_rate, rental_duration
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
