SELECT i.inventory_id, i.film_id, s.manager_staff_id,
       a.address, nullif(a.district, '') AS district, a.city, a.country
FROM inventory i
LEFT JOIN lookup s ON s.kind = 'store' AND s.lookup_id = i.store_id
LEFT JOIN {{ located_addresses }} a ON a.address_id = s.address_id
