SELECT staff_id AS id, first_name || ' ' || last_name AS name, address,
       postal_code AS "zip code", phone, city, country, store_id AS sid
FROM staff JOIN {{ located_addresses }} USING (address_id)
WHERE country IS NOT NULL
