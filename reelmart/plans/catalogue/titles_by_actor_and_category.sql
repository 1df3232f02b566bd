SELECT actor_id, category_id, category, string_agg(title, ', ' ORDER BY title) AS titles
FROM (SELECT film_id, linked_id AS actor_id FROM film_link WHERE kind = 'actor')
JOIN film USING (film_id)
JOIN {{ film_categories }} USING (film_id)
GROUP BY ALL
