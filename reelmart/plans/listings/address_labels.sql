SELECT address_id, address, coalesce(address2, '') AS address2,
       if(district = '', 'No district', district) AS district,
       coalesce(postal_code, '') AS postal_code
FROM address
