WITH entries AS (
    SELECT customer_id, rental_date AS booked, rental_rate AS owed, overdue
    FROM {{ priced_rentals }}
    UNION ALL
    SELECT customer_id, payment_date, -amount, 0 FROM payment
), balances AS (
    SELECT DISTINCT customer_id, booked,
           sum(owed) OVER so_far + coalesce(sum(overdue) OVER so_far, 0) // 86400000000 AS balance
    FROM entries
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY booked)
)
SELECT r.rental_id, r.customer_id, r.rental_date, coalesce(b.balance, 0)::DECIMAL(18, 2) AS balance
FROM rental r ASOF LEFT JOIN balances b
  ON r.customer_id = b.customer_id AND r.rental_date >= b.booked
