SELECT actor_id, category_id, category, titles
FROM actor LEFT JOIN {{ titles_by_actor_and_category }} USING (actor_id)
