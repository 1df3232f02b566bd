SELECT rental_id, rental_date, first_name || ' ' || last_name AS clerk
FROM rental LEFT JOIN staff USING (staff_id)
