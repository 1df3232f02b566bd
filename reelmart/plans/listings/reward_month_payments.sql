SELECT * FROM payment
WHERE (payment_date AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'
