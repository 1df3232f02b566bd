SELECT p.payment_id, p.customer_id, p.staff_id, p.rental_id, r.inventory_id, i.film_id,
       p.amount, p.payment_date
FROM payment p LEFT JOIN rental r USING (rental_id) LEFT JOIN inventory i USING (inventory_id)
