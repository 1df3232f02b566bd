SELECT p.*, i.inventory_id, i.film_id, i.store_id
FROM payment p JOIN rental USING (rental_id) JOIN inventory i USING (inventory_id)
