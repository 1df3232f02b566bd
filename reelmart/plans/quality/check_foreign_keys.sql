WITH pointers (child_table, child_column, ids) AS (
    SELECT 'city', 'country_id', list(country_id) FROM lookup WHERE kind = 'city'
    UNION ALL SELECT 'address', 'city_id', list(city_id) FROM address
    UNION ALL SELECT 'store', 'address_id', list(address_id) FROM lookup WHERE kind = 'store'
    UNION ALL SELECT 'staff', 'address_id', list(address_id) FROM staff
    UNION ALL SELECT 'staff', 'store_id', list(store_id) FROM staff
    UNION ALL SELECT 'customer', 'address_id', list(address_id) FROM customer_account
    UNION ALL SELECT 'customer', 'store_id', list(store_id) FROM customer_account
    UNION ALL SELECT 'film', 'language_id', list(language_id) FROM film
    UNION ALL SELECT 'film', 'original_language_id', list(original_language_id) FROM film
    UNION ALL SELECT 'film_actor', 'actor_id', list(linked_id) FROM film_link WHERE kind = 'actor'
    UNION ALL SELECT 'film_actor', 'film_id', list(film_id) FROM film_link WHERE kind = 'actor'
    UNION ALL SELECT 'film_category', 'film_id', list(film_id) FROM film_link
              WHERE kind = 'category'
    UNION ALL SELECT 'film_category', 'category_id', list(linked_id) FROM film_link
              WHERE kind = 'category'
    UNION ALL SELECT 'inventory', 'film_id', list(film_id) FROM inventory
    UNION ALL SELECT 'inventory', 'store_id', list(store_id) FROM inventory
    UNION ALL SELECT 'rental', 'inventory_id', list(inventory_id) FROM rental
    UNION ALL SELECT 'rental', 'customer_id', list(customer_id) FROM rental
    UNION ALL SELECT 'rental', 'staff_id', list(staff_id) FROM rental
    UNION ALL SELECT 'payment', 'customer_id', list(customer_id) FROM payment
    UNION ALL SELECT 'payment', 'staff_id', list(staff_id) FROM payment
    UNION ALL SELECT 'payment', 'rental_id', list(rental_id) FROM payment
), links AS (
    SELECT child_table, child_column, replace(child_column[:-4], 'original_', '') AS parent_table,
           unnest(coalesce(ids, [NULL])) AS id
    FROM pointers
), parents (parent_table, id) AS (
    SELECT kind, lookup_id FROM lookup
    WHERE kind IN ('country', 'city', 'language', 'category', 'store')
    UNION SELECT 'staff', staff_id FROM staff
    UNION SELECT 'address', address_id FROM address
    UNION SELECT 'customer', customer_id FROM customer_account
    UNION SELECT 'actor', actor_id FROM actor
    UNION SELECT 'film', film_id FROM film
    UNION SELECT 'inventory', inventory_id FROM inventory
    UNION SELECT 'rental', rental_id FROM rental
)
SELECT child_table, child_column, l.parent_table, count(l.id) AS rows_checked,
       count(l.id) FILTER (p.id IS NULL) AS orphan_rows,
       count(DISTINCT l.id) FILTER (p.id IS NULL) AS orphan_keys
FROM links l LEFT JOIN parents p ON p.parent_table = l.parent_table AND p.id = l.id
GROUP BY ALL
