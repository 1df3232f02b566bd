WITH counted AS (
    SELECT DISTINCT d.customer_id,
           (SELECT count(*) FROM rental r WHERE r.customer_id = d.customer_id) AS rentals,
           (SELECT count(*) FROM payment p WHERE p.customer_id = d.customer_id) AS payments
    FROM change_request d
    WHERE kind = 'delete' AND customer_id IS NOT NULL
)
SELECT customer_id,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer_account) THEN 'not_found'
            WHEN rentals + payments > 0 THEN 'blocked'
            ELSE 'deleted' END AS outcome,
       rentals, payments
FROM counted
