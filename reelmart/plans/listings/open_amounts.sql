SELECT rental_id, (amount_due - amount_paid)::DECIMAL(18, 2) AS "open"
FROM {{ rental_settlement }}
WHERE amount_due <> amount_paid
