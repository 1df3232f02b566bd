WITH loans AS (
    SELECT *, TIMESTAMPTZ '2022-08-01 00:00:00+00' AS as_of,
           return_date IS NULL OR return_date > as_of AS still_out,
           epoch_us(if(still_out, as_of, return_date)) - epoch_us(rental_date) - allowed AS late
    FROM {{ priced_rentals }}
)
SELECT rental_id, customer_id, film_id, rental_date + to_microseconds(allowed) AS due_date,
       still_out, (late // 86400000000)::INT AS days_overdue,
       days_overdue::DECIMAL(18, 2) AS late_fee,
       if(late > 2 * allowed, replacement_cost, 0)::DECIMAL(5, 2) AS replacement_charge
FROM loans
WHERE rental_date <= as_of AND late > 0
