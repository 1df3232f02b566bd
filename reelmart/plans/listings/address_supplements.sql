SELECT address_id, coalesce(address2 || ', ' || postal_code, address2, postal_code) AS supplement
FROM address
