WITH payers AS (
    SELECT customer_id, max(payment_date) AS last_payment, count(*) AS payments,
           sum(amount)::DECIMAL(18, 2) AS spent
    FROM payment SEMI JOIN customer_account USING (customer_id)
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_payment) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS spend_score
FROM payers
