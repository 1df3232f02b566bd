SELECT category, sum(amount)::DECIMAL(18, 2) AS total_sales
FROM {{ copy_payments }} JOIN film USING (film_id) JOIN {{ film_categories }} USING (film_id)
GROUP BY category
ORDER BY total_sales DESC, category
