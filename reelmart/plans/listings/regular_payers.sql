SELECT customer_id, count(*) AS payments, sum(amount)::DECIMAL(18, 2) AS total_amount
FROM payment
GROUP BY customer_id
HAVING payments > 7 AND total_amount > 20.00
