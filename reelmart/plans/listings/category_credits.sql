SELECT c.name AS category, f.film_id, title, first_name || ' ' || last_name AS actor
FROM lookup c
LEFT JOIN film_link l ON l.kind = 'category' AND l.linked_id = c.lookup_id
LEFT JOIN film f ON f.film_id = l.film_id
JOIN {{ cast_links }} a ON a.film_id = f.film_id
WHERE c.kind = 'category'
