SELECT customer_id, first_name || ' ' || last_name AS name,
       if(address IS NULL, NULL,
          concat_ws(', ', address, address2, district, postal_code, city, country)
       ) AS postal_address
FROM customer_account LEFT JOIN {{ located_addresses }} USING (address_id)
WHERE activebool
