WITH candidates AS (
    SELECT * EXCLUDE (line_id) FROM {{ delivered_rentals }}
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, line_id DESC) = 1
), screened AS (
    SELECT c.*, r.rental_id IS NOT NULL AS is_stored,
           CASE WHEN r.last_update >= c.last_update THEN 'stale'
                WHEN c.inventory_id NOT IN (SELECT inventory_id FROM inventory)
                  OR c.customer_id NOT IN (SELECT customer_id FROM customer_account)
                  OR c.staff_id NOT IN (SELECT staff_id FROM staff) THEN 'dangling' END AS fault
    FROM candidates c LEFT JOIN rental r ON r.rental_id = c.rental_id
), duplicates AS (
    SELECT c.rental_id FROM screened c JOIN rental r USING (rental_date, inventory_id, customer_id)
    WHERE r.rental_id <> c.rental_id
    UNION
    SELECT c.rental_id
    FROM screened c JOIN screened o USING (rental_date, inventory_id, customer_id)
    WHERE o.rental_id < c.rental_id AND o.fault IS NULL
), decided AS (
    SELECT * EXCLUDE (is_stored, fault),
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN rental_id IN (FROM duplicates) THEN 'duplicate'
                WHEN is_stored THEN 'updated' ELSE 'inserted' END AS outcome
    FROM screened
), written AS (
    SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id,
           if(outcome = 'updated', TIMESTAMPTZ '2022-08-03 00:00:00+00', last_update) AS last_update
    FROM decided WHERE outcome IN ('updated', 'inserted')
), afterwards AS (
    FROM written UNION ALL FROM rental ANTI JOIN written USING (rental_id)
)
SELECT * REPLACE (coalesce(outcome, 'not_sent') AS outcome)
FROM afterwards FULL JOIN (SELECT rental_id, outcome FROM decided) USING (rental_id)
