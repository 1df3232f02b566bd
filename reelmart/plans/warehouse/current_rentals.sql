SELECT * EXCLUDE (line_id)
FROM (SELECT NULL AS line_id, * FROM rental UNION ALL SELECT * FROM {{ delivered_rentals }})
QUALIFY row_number() OVER (
    PARTITION BY rental_id ORDER BY last_update DESC, line_id DESC NULLS FIRST
) = 1
