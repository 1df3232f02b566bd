SELECT address_id,
       CASE WHEN row_number() OVER by_id <= 2 THEN 'store'
            WHEN row_number() OVER by_id <= 4 THEN 'staff'
            ELSE 'customer' END AS "role",
       address, city, country
FROM {{ located_addresses }}
WINDOW by_id AS (ORDER BY address_id)
