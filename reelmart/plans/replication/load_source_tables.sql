WITH counted (table_name, rows_in, rows_loaded) AS (
    SELECT name, (SELECT count(*) FROM lookup WHERE kind = kinds.name), (
        SELECT count(*) FROM lookup
        WHERE kind = kinds.name
          AND (kind <> 'city' OR country_id IS NOT NULL)
          AND (kind <> 'store' OR manager_staff_id IS NOT NULL AND address_id IS NOT NULL))
    FROM unnest(['country', 'city', 'language', 'category', 'store']) AS kinds (name)
    UNION ALL SELECT 'staff', count(*), count(*) FROM staff
    UNION ALL SELECT 'address', count(*), count(*) FROM address
    UNION ALL SELECT 'customer', count(*), count(*) FROM customer_account
    UNION ALL SELECT 'actor', count(*), count(*) FROM actor
    UNION ALL SELECT 'film', count(*), count(*) FROM film
    UNION ALL SELECT 'film_actor', count(*), count(*) FROM film_link WHERE kind = 'actor'
    UNION ALL SELECT 'film_category', count(*), count(*) FROM film_link WHERE kind = 'category'
    UNION ALL SELECT 'inventory', count(*), count(*) FROM inventory
    UNION ALL SELECT 'rental', count(*), count(*) FROM rental
    UNION ALL
    SELECT 'payment', count(*), count(DISTINCT (payment_id, payment_date)) FILTER (
        strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') BETWEEN '2022-01' AND '2022-07')
    FROM payment
)
SELECT *, rows_in - rows_loaded AS rows_rejected FROM counted
