SELECT customer_id, store_id, first_name, last_name, email, active,
       address, district, city, country, zip, phone
FROM customer_account LEFT JOIN {{ cleaned_addresses }} USING (address_id)
