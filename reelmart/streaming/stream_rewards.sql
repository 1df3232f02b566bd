SELECT customer_id, strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') AS payment_month, email,
       count(*) AS payments, sum(amount)::DECIMAL(18, 2) AS total_amount
FROM payment JOIN customer_account USING (customer_id)
GROUP BY ALL
HAVING payments > 7 AND total_amount > 20.00
