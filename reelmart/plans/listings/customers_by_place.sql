SELECT id, name, address FROM {{ customer_list }} ORDER BY country, city, id
