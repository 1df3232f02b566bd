SELECT 'actor_info' AS report_name, 'view' AS report_kind, count(*) AS result_count
FROM {{ actor_info }}
UNION ALL SELECT 'customer_list', 'view', count(*) FROM {{ customer_list }}
UNION ALL SELECT 'staff_list', 'view', count(*) FROM {{ staff_list }}
UNION ALL SELECT 'film_list', 'view', count(*) FROM {{ film_list }}
UNION ALL SELECT 'film_list_formatted', 'view', count(*) FROM {{ film_list_formatted }}
UNION ALL SELECT 'sales_by_film_category', 'view', count(*) FROM {{ sales_by_film_category }}
UNION ALL SELECT 'sales_by_store', 'view', count(*) FROM {{ sales_by_store }}
UNION ALL SELECT 'inventory_in_stock', 'function', count(*) FROM {{ inventory_in_stock }}
          WHERE in_stock
UNION ALL SELECT 'inventory_held_by_customer', 'function', count(customer_id)
          FROM {{ inventory_held_by_customer }}
UNION ALL SELECT 'film_in_stock', 'function', count(*) FROM {{ film_in_stock }}
UNION ALL SELECT 'film_not_in_stock', 'function', count(*) FROM {{ film_not_in_stock }}
UNION ALL SELECT 'customer_balance', 'function', count(*) FROM {{ customer_balance }}
          WHERE balance > 0
UNION ALL SELECT 'rewards_report', 'function', count(*) FROM {{ rewards_report }}
