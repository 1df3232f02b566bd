SELECT f.film_id, f.title, f.description, category.name AS category, spoken.name AS "language",
       f.rating, f.release_year, f.rental_duration, coalesce(c.actor, ['-1']) AS actor,
       f.special_features, f.fulltext, f.length, f.rental_rate, f.replacement_cost
FROM film f
LEFT JOIN film_link l ON l.kind = 'category' AND l.film_id = f.film_id
LEFT JOIN lookup category ON category.kind = 'category' AND category.lookup_id = l.linked_id
LEFT JOIN lookup spoken ON spoken.kind = 'language' AND spoken.lookup_id = f.language_id
LEFT JOIN {{ cast_names }} c ON c.film_id = f.film_id
