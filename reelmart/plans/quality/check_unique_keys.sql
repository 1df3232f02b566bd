WITH held (table_name, key_columns, key) AS (
    SELECT kind, kind || '_id', [lookup_id] FROM lookup
    WHERE kind IN ('country', 'city', 'language', 'category', 'store')
    UNION ALL SELECT 'store', 'manager_staff_id', [manager_staff_id] FROM lookup
              WHERE kind = 'store' AND manager_staff_id IS NOT NULL
    UNION ALL SELECT 'staff', 'staff_id', [staff_id] FROM staff
    UNION ALL SELECT 'address', 'address_id', [address_id] FROM address
    UNION ALL SELECT 'customer', 'customer_id', [customer_id] FROM customer_account
    UNION ALL SELECT 'actor', 'actor_id', [actor_id] FROM actor
    UNION ALL SELECT 'film', 'film_id', [film_id] FROM film
    UNION ALL SELECT 'film_actor', 'actor_id,film_id', [linked_id, film_id] FROM film_link
              WHERE kind = 'actor'
    UNION ALL SELECT 'film_category', 'film_id,category_id', [film_id, linked_id] FROM film_link
              WHERE kind = 'category'
    UNION ALL SELECT 'inventory', 'inventory_id', [inventory_id] FROM inventory
    UNION ALL SELECT 'rental', 'rental_id', [rental_id] FROM rental
    UNION ALL SELECT 'rental', 'rental_date,inventory_id,customer_id',
                     [epoch_us(rental_date), inventory_id, customer_id] FROM rental
    UNION ALL SELECT 'payment', 'payment_date,payment_id', [epoch_us(payment_date), payment_id]
              FROM payment
), rules (table_name, key_columns) AS (
    SELECT name, name || '_id'
    FROM unnest(['country', 'city', 'language', 'category', 'store', 'staff', 'address',
                 'customer', 'actor', 'film', 'inventory', 'rental']) AS tables (name)
    UNION ALL
    VALUES ('store', 'manager_staff_id'), ('film_actor', 'actor_id,film_id'),
           ('film_category', 'film_id,category_id'), ('payment', 'payment_date,payment_id'),
           ('rental', 'rental_date,inventory_id,customer_id')
)
SELECT table_name, key_columns, coalesce(sum(holders), 0)::BIGINT AS rows_checked,
       count(*) FILTER (holders > 1) AS repeated_keys,
       coalesce(sum(holders) FILTER (holders > 1), 0)::BIGINT AS rows_involved
FROM rules
LEFT JOIN (SELECT *, count(*) AS holders FROM held GROUP BY ALL) USING (table_name, key_columns)
GROUP BY ALL
