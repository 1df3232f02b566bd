SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, film_id
FROM {{ current_rentals }} LEFT JOIN inventory USING (inventory_id)
