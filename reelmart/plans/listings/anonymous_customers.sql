SELECT * EXCLUDE (first_name, last_name, email, address_id) FROM customer_account
