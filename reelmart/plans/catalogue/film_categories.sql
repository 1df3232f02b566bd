SELECT l.film_id, c.lookup_id AS category_id, c.name AS category
FROM film_link l JOIN lookup c ON c.lookup_id = l.linked_id
WHERE l.kind = 'category' AND c.kind = 'category'
