WITH credits AS (
    SELECT actor_id, film_id, revenue, count(*) OVER (PARTITION BY film_id) AS cast_size
    FROM {{ cast_links }}
    LEFT JOIN (SELECT film_id, sum(amount) AS revenue FROM {{ copy_payments }} GROUP BY film_id)
    USING (film_id)
)
SELECT actor_id, count(film_id) AS films, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS full_sales,
       coalesce(sum(revenue::DOUBLE / cast_size), 0) AS shared_sales
FROM actor LEFT JOIN credits USING (actor_id)
GROUP BY actor_id
