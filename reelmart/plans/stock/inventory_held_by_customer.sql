SELECT inventory_id, (
    SELECT arg_max(customer_id, (rental_date, rental_id)) FROM rental r
    WHERE r.inventory_id = i.inventory_id AND return_date IS NULL
) AS customer_id
FROM inventory i
