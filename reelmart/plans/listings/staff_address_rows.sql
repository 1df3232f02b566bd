SELECT * FROM address ORDER BY address_id LIMIT 2 OFFSET 2
