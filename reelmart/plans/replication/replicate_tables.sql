WITH counted (name, line_count, field_count, null_fields) AS (
    SELECT 'country', count(*), 3, 0 FROM lookup WHERE kind = 'country'
    UNION ALL SELECT 'city', count(*), 4, count(*) - count(country_id) FROM lookup
              WHERE kind = 'city'
    UNION ALL SELECT 'language', count(*), 3, 0 FROM lookup WHERE kind = 'language'
    UNION ALL SELECT 'category', count(*), 3, 0 FROM lookup WHERE kind = 'category'
    UNION ALL SELECT 'store', count(*), 4,
                     2 * count(*) - count(manager_staff_id) - count(address_id)
              FROM lookup WHERE kind = 'store'
    UNION ALL SELECT 'staff', count(*), 11,
                     3 * count(*) - count(email) - count(password) - count(picture) FROM staff
    UNION ALL SELECT 'address', count(*), 8, 2 * count(*) - count(address2) - count(postal_code)
              FROM address
    UNION ALL SELECT 'customer', count(*), 10,
                     3 * count(*) - count(email) - count(last_update) - count(active)
              FROM customer_account
    UNION ALL SELECT 'actor', count(*), 4, 0 FROM actor
    UNION ALL SELECT 'film', count(*), 14,
                     6 * count(*) - count(description) - count(release_year) - count(length)
                     - count(original_language_id) - count(rating) - count(special_features)
              FROM film
    UNION ALL SELECT 'film_actor', count(*), 3, 0 FROM film_link WHERE kind = 'actor'
    UNION ALL SELECT 'film_category', count(*), 3, 0 FROM film_link WHERE kind = 'category'
    UNION ALL SELECT 'inventory', count(*), 4, 0 FROM inventory
    UNION ALL SELECT 'rental', count(*), 7, count(*) - count(return_date) FROM rental
    UNION ALL SELECT strftime(payment_date AT TIME ZONE 'UTC', 'payment_p%Y_%m'), count(*), 6, 0
              FROM payment GROUP BY 1
)
SELECT name || '.csv' AS file_name, line_count, field_count, null_fields FROM counted
