SELECT payment_id, payment_date, customer_id, rental_id, amount,
       lag(payment_id) OVER alike AS previous_payment_id
FROM (SELECT DISTINCT * FROM payment WHERE amount > 0)
WINDOW alike AS (PARTITION BY customer_id, rental_id, amount ORDER BY payment_date, payment_id)
QUALIFY epoch_us(payment_date) - epoch_us(lag(payment_date) OVER alike) <= 60000000
