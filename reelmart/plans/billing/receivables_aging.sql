WITH charges AS (
    SELECT customer_id, rental_id, rental_date,
           greatest(rental_rate + overdue // 86400000000, 0) AS charge,
           (epoch_us(TIMESTAMPTZ '2022-08-01 00:00:00+00') - epoch_us(rental_date)) // 86400000000
               AS age
    FROM {{ priced_rentals }}
    WHERE rental_date <= TIMESTAMPTZ '2022-08-01 00:00:00+00'
), credits AS (
    SELECT customer_id, sum(amount) AS credit FROM payment
    WHERE payment_date <= TIMESTAMPTZ '2022-08-01 00:00:00+00'
    GROUP BY customer_id
), settled AS (
    SELECT *, sum(charge) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) - charge
                  AS earlier_charges,
           charge - least(charge, greatest(coalesce(credit, 0) - earlier_charges, 0)) AS unpaid
    FROM charges LEFT JOIN credits USING (customer_id)
)
SELECT customer_id, sum(if(age <= 30, unpaid, 0))::DECIMAL(18, 2) AS due_0_30,
       sum(if(age BETWEEN 31 AND 90, unpaid, 0))::DECIMAL(18, 2) AS due_31_90,
       sum(if(age > 90, unpaid, 0))::DECIMAL(18, 2) AS due_over_90,
       min(rental_date) AS oldest_unpaid
FROM settled
WHERE unpaid > 0
GROUP BY customer_id
