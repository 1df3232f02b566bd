SELECT customer_id AS id, first_name || ' ' || last_name AS name, address,
       postal_code AS "zip code", phone, city, country, if(activebool, 'active', '') AS notes,
       store_id AS sid
FROM customer_account JOIN {{ located_addresses }} USING (address_id)
WHERE country IS NOT NULL
