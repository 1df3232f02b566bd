SELECT change_id,
       (SELECT coalesce(max(customer_id), 0) FROM customer_account)
           + row_number() OVER (ORDER BY changed_at, change_id) AS customer_id
FROM (SELECT DISTINCT change_id, changed_at FROM change_request WHERE kind = 'insert')
