WITH compared AS (
    SELECT rental_id, (rental_rate + overdue // 86400000000)::DECIMAL(18, 2) AS amount_due,
           count(amount) AS payments, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_paid,
           max(payment_date) AS last_payment
    FROM rental
    LEFT JOIN {{ priced_rentals }} USING (rental_id)
    LEFT JOIN payment USING (rental_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN amount_due IS NULL THEN 'unpriced'
               WHEN amount_paid = amount_due THEN 'settled'
               WHEN payments = 0 THEN 'unpaid'
               WHEN amount_paid < amount_due THEN 'underpaid'
               ELSE 'overpaid' END AS status
FROM compared
