WITH credits AS (SELECT film_id, first_name || ' ' || last_name AS name FROM {{ cast_links }})
SELECT film_id AS fid, title, description, category, rental_rate AS price, length, rating,
       string_agg(name, ', ' ORDER BY name) AS actors
FROM film JOIN {{ film_categories }} USING (film_id) JOIN credits USING (film_id)
GROUP BY ALL
