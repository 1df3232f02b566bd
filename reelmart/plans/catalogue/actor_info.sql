WITH entries AS (
    SELECT DISTINCT actor_id, category || ': ' || titles AS entry
    FROM {{ titles_by_actor_and_category }}
)
SELECT actor_id, first_name, last_name, string_agg(entry, ', ' ORDER BY entry) AS film_info
FROM actor LEFT JOIN entries USING (actor_id)
GROUP BY ALL
