SELECT inventory_id, count(rental_id) AS open_rentals, count(rental_id) = 0 AS in_stock,
       arg_max(customer_id, (rental_date, rental_id)) AS customer_id
FROM inventory
LEFT JOIN (SELECT * FROM {{ current_rentals }} WHERE return_date IS NULL) USING (inventory_id)
GROUP BY inventory_id
