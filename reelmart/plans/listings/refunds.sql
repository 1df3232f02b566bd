SELECT * FROM payment WHERE amount < 0 AND payment_date <= TIMESTAMPTZ '2022-08-01 00:00:00+00'
