WITH store_days AS (
    SELECT store_id, count(*) AS copies,
           unnest(generate_series(DATE '2022-01-01', DATE '2022-07-31', INTERVAL 1 DAY)) AS midnight
    FROM inventory
    GROUP BY store_id
), loans AS (
    SELECT store_id, inventory_id, rental_date AT TIME ZONE 'UTC' AS began,
           coalesce(return_date AT TIME ZONE 'UTC', 'infinity') AS ended
    FROM rental JOIN inventory USING (inventory_id)
)
SELECT d.store_id, midnight::DATE AS fdate, copies, count(DISTINCT inventory_id) AS copies_out,
       copies - count(DISTINCT inventory_id) AS copies_in_stock
FROM store_days d
LEFT JOIN loans l ON l.store_id = d.store_id AND began <= midnight AND ended > midnight
GROUP BY d.store_id, midnight, copies
