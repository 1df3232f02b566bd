WITH loans AS (
    SELECT customer_id, staff_id, film_id, epoch_us(rental_date) AS micros
    FROM rental JOIN inventory USING (inventory_id)
), renters AS (
    SELECT film_id, count(DISTINCT customer_id) AS renters FROM loans GROUP BY film_id
), pairs AS (
    SELECT a.film_id AS film_a, b.film_id AS film_b, count(DISTINCT customer_id) AS customers
    FROM loans a JOIN loans b USING (customer_id, staff_id)
    WHERE a.film_id < b.film_id AND abs(a.micros - b.micros) <= 120000000
    GROUP BY ALL
    HAVING customers >= 2
)
SELECT pairs.*, a.renters AS customers_a, b.renters AS customers_b,
       customers / least(a.renters, b.renters) AS affinity
FROM pairs JOIN renters a ON a.film_id = film_a JOIN renters b ON b.film_id = film_b
