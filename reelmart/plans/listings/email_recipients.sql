SELECT customer_id, first_name || ' ' || last_name || ' <' || email || '>' AS recipient
FROM customer_account
