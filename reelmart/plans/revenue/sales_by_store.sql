SELECT a.city || ',' || a.country AS store, m.first_name || ' ' || m.last_name AS manager,
       sum(p.amount)::DECIMAL(18, 2) AS total_sales
FROM {{ copy_payments }} p
JOIN lookup s ON s.kind = 'store' AND s.lookup_id = p.store_id
JOIN {{ located_addresses }} a ON a.address_id = s.address_id AND a.country IS NOT NULL
JOIN staff m ON m.staff_id = s.manager_staff_id
GROUP BY p.store_id, a.city, a.country, manager
ORDER BY a.country, a.city, p.store_id
