SELECT a.actor_id, l.film_id, a.first_name, a.last_name
FROM film_link l JOIN actor a ON l.kind = 'actor' AND a.actor_id = l.linked_id
