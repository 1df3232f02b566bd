SELECT customer_id, (max(payment_date) AT TIME ZONE 'UTC')::DATE AS last_paid,
       date_trunc('month', last_paid - INTERVAL 3 MONTH)::DATE AS rewarded_month
FROM payment
GROUP BY customer_id
