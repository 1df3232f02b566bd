WITH attributed AS (
    SELECT a.country, i.store_id, f.rating, p.amount
    FROM payment p
    LEFT JOIN customer_account c ON c.customer_id = p.customer_id
    LEFT JOIN {{ located_addresses }} a ON a.address_id = c.address_id
    LEFT JOIN rental r ON r.rental_id = p.rental_id
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
    LEFT JOIN film f ON f.film_id = i.film_id
)
SELECT ['country,store_id,rating', 'country,store_id', 'country,rating', 'country',
        'store_id,rating', 'store_id', 'rating', 'none'][grouping(country, store_id, rating) + 1]
           AS grouped_by,
       country, store_id, rating, count(*) AS payments, sum(amount)::DECIMAL(18, 2) AS total_sales
FROM attributed
GROUP BY CUBE (country, store_id, rating)
HAVING count(*) > 0
