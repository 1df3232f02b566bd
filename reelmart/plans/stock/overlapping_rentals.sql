SELECT later.rental_id, inventory_id, count(*) AS blockers,
       arg_min(earlier.rental_id, (earlier.rental_date, earlier.rental_id)) AS first_blocker_id
FROM rental later JOIN rental earlier USING (inventory_id)
WHERE (earlier.rental_date, earlier.rental_id) < (later.rental_date, later.rental_id)
  AND (earlier.return_date IS NULL OR earlier.return_date > later.rental_date)
GROUP BY ALL
