WITH merged AS (
    SELECT * FROM (FROM payment UNION ALL BY NAME FROM {{ ingest_payment_extracts }})
    QUALIFY row_number() OVER (
        PARTITION BY payment_id, payment_date ORDER BY line_id DESC NULLS LAST
    ) = 1
)
SELECT p.payment_id, p.customer_id, p.staff_id, p.rental_id, r.inventory_id, i.film_id,
       p.amount, p.payment_date,
       strftime(p.payment_date AT TIME ZONE 'UTC', '%Y-%m') AS payment_month
FROM merged p LEFT JOIN rental r USING (rental_id) LEFT JOIN inventory i USING (inventory_id)
