SELECT payment_id, payment_date, first_name || ' ' || last_name AS payer, title, amount
FROM {{ copy_payments }} JOIN film USING (film_id) JOIN customer_account USING (customer_id)
