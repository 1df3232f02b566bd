SELECT * FROM customer_account
WHERE customer_id IN (SELECT customer_id FROM rental WHERE return_date IS NULL)
