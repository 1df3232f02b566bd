SELECT customer_id, if(activebool, 'active', '') AS notes,
       if(activebool = (active <> 0), 'confirmed', 'to check') AS flags
FROM customer_account
