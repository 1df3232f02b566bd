WITH RECURSIVE links AS {{ cast_links }}, neighbours AS (
    SELECT DISTINCT a.actor_id, b.actor_id AS other_id FROM links a JOIN links b USING (film_id)
), reached (actor_id, distance, via_actor_id) USING KEY (actor_id) AS (
    (SELECT actor_id, 0, NULL::BIGINT FROM actor LEFT JOIN links USING (actor_id)
     GROUP BY actor_id ORDER BY count(film_id) DESC, actor_id LIMIT 1)
    UNION ALL
    SELECT n.other_id, min(r.distance) + 1, min(r.actor_id)
    FROM reached r JOIN neighbours n USING (actor_id)
    WHERE n.other_id NOT IN (SELECT actor_id FROM recurring.reached)
    GROUP BY n.other_id
)
SELECT actor_id, distance, via_actor_id FROM actor LEFT JOIN reached USING (actor_id)
