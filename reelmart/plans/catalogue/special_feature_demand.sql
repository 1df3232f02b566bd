SELECT feature, count(DISTINCT film_id) AS films, count(DISTINCT inventory_id) AS copies,
       count(DISTINCT rental_id) AS rentals
FROM (SELECT film_id, unnest(special_features) AS feature FROM film)
LEFT JOIN inventory USING (film_id)
LEFT JOIN rental USING (inventory_id)
WHERE feature IS NOT NULL
GROUP BY feature
