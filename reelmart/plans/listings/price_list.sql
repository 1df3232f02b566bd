SELECT title, film_id, rental_rate, rental_duration, replacement_cost FROM film
