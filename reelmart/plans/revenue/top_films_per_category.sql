SELECT category_id, category,
       (row_number() OVER (PARTITION BY category_id ORDER BY sum(amount) DESC, film_id))::INT
           AS place,
       film_id, title, sum(amount)::DECIMAL(18, 2) AS total_sales
FROM {{ copy_payments }} JOIN film USING (film_id) JOIN {{ film_categories }} USING (film_id)
GROUP BY category_id, category, film_id, title
QUALIFY place <= 10
