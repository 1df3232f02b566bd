WITH last_requests AS (
    SELECT film_id AS old_film_id, arg_max(new_film_id, (changed_at, change_id)) AS new_id
    FROM change_request SEMI JOIN film USING (film_id)
    WHERE kind = 'rekey' AND new_film_id IS NOT NULL
    GROUP BY film_id
), applied AS (
    SELECT * FROM last_requests
    WHERE new_id NOT IN (SELECT film_id FROM film)
    QUALIFY count(*) OVER (PARTITION BY new_id) = 1
), stored (table_name, old_film_id, other_id, last_update) AS (
    SELECT 'film', film_id, NULL, last_update FROM film
    UNION ALL SELECT 'inventory', film_id, inventory_id, last_update FROM inventory
    UNION ALL SELECT 'film_' || kind, film_id, linked_id, last_update FROM film_link
              WHERE kind IN ('actor', 'category')
)
SELECT table_name, coalesce(new_id, old_film_id) AS film_id, other_id, old_film_id,
       if(new_id IS NULL, last_update, TIMESTAMPTZ '2022-08-03 00:00:00+00') AS last_update
FROM stored LEFT JOIN applied USING (old_film_id)
