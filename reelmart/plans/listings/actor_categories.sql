SELECT actor_id, string_agg(DISTINCT category, ', ' ORDER BY category) AS categories
FROM {{ cast_links }} JOIN {{ film_categories }} USING (film_id)
GROUP BY actor_id
