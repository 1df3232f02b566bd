SELECT address_id, address, district, city, country FROM {{ located_addresses }}
