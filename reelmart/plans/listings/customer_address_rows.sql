SELECT * FROM address ORDER BY address_id OFFSET 4
