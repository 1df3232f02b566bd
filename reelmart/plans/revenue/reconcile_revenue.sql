WITH traced AS (
    SELECT p.amount, p.payment_date, r.rental_id, f.film_id,
           (SELECT count(*) FROM {{ film_categories }} c WHERE c.film_id = f.film_id) AS links
    FROM payment p
    LEFT JOIN rental r ON r.rental_id = p.rental_id
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
    LEFT JOIN film f ON f.film_id = i.film_id
)
SELECT strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') AS payment_month,
       sum(amount)::DECIMAL(18, 2) AS total_amount,
       sum(if(rental_id IS NULL, amount, 0))::DECIMAL(18, 2) AS no_rental,
       sum(if(rental_id IS NOT NULL AND film_id IS NULL, amount, 0))::DECIMAL(18, 2) AS no_film,
       sum(if(film_id IS NOT NULL AND links = 0, amount, 0))::DECIMAL(18, 2) AS no_category,
       sum(amount * greatest(links - 1, 0))::DECIMAL(18, 2) AS counted_again,
       sum(amount * links)::DECIMAL(18, 2) AS category_sales
FROM traced
GROUP BY ALL
