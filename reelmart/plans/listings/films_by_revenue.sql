SELECT film_id, title, sum(amount)::DECIMAL(18, 2) AS total_sales
FROM {{ copy_payments }} JOIN film USING (film_id)
GROUP BY ALL
ORDER BY total_sales DESC, film_id
