WITH sent AS (
    SELECT * FROM {{ delivered_rentals }}
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, line_id DESC) = 1
), compared AS (
    SELECT rental_id, s.line_id,
           [name FOR name IN [
               if(s.rental_date <> r.rental_date, 'rental_date', NULL),
               if(s.inventory_id <> r.inventory_id, 'inventory_id', NULL),
               if(s.customer_id <> r.customer_id, 'customer_id', NULL),
               if(s.return_date IS DISTINCT FROM r.return_date, 'return_date', NULL),
               if(s.staff_id <> r.staff_id, 'staff_id', NULL),
               if(s.last_update <> r.last_update, 'last_update', NULL)
           ] IF name IS NOT NULL] AS changed_columns
    FROM sent s JOIN rental r USING (rental_id)
)
SELECT rental_id, if(len(changed_columns) = 0, 'same', 'changed') AS status,
       changed_columns, line_id
FROM compared
UNION ALL
SELECT rental_id, 'new', [], line_id FROM sent ANTI JOIN rental USING (rental_id)
UNION ALL
SELECT rental_id, 'not_sent', [], NULL FROM rental ANTI JOIN sent USING (rental_id)
