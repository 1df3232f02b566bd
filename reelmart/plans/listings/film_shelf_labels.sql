SELECT film_id, string_agg(category, ', ' ORDER BY category) AS categories
FROM {{ film_categories }}
GROUP BY film_id
