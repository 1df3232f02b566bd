SELECT l.film_id, list(DISTINCT n.actor ORDER BY n.actor) AS actor
FROM film_link l JOIN {{ actor_names }} n ON l.kind = 'actor' AND n.actor_id = l.linked_id
GROUP BY l.film_id
