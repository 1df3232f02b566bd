SELECT * FROM customer_account
WHERE customer_id IN (
    SELECT customer_id FROM payment
    WHERE strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') = '2022-03'
    GROUP BY customer_id
    HAVING count(*) > 7 AND sum(amount) > 20.00
)
