WITH marked AS (
    SELECT customer_id, rental_date,
           rental_date > lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date)
                         + INTERVAL 30 MINUTE AS after_pause
    FROM rental
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY rental_date)
                  AS visit
    FROM marked
)
SELECT customer_id, min(rental_date) AS visit_start, max(rental_date) AS visit_end,
       count(*) AS rentals
FROM numbered
GROUP BY customer_id, visit
