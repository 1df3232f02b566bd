SELECT staff_id, first_name, last_name, email,
       address, nullif(district, '') AS district, city, country, store_id
FROM staff LEFT JOIN {{ located_addresses }} USING (address_id)
