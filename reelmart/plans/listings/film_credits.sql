SELECT f.film_id, title, linked_id AS actor_id, first_name || ' ' || last_name AS actor
FROM film f
LEFT JOIN film_link l ON l.kind = 'actor' AND l.film_id = f.film_id
LEFT JOIN actor a ON a.actor_id = l.linked_id
