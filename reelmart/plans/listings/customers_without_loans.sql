SELECT * FROM customer_account WHERE customer_id NOT IN (SELECT customer_id FROM rental)
