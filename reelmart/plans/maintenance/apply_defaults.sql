WITH completed AS (
    SELECT DISTINCT change_id,
           if(list_contains(set_columns, 'store_id'), store_id, NULL) AS store_id,
           if(list_contains(set_columns, 'first_name'), first_name, NULL) AS first_name,
           if(list_contains(set_columns, 'last_name'), last_name, NULL) AS last_name,
           if(list_contains(set_columns, 'email'), email, NULL) AS email,
           if(list_contains(set_columns, 'address_id'), address_id, NULL) AS address_id,
           if(list_contains(set_columns, 'activebool'), activebool, true) AS activebool,
           if(list_contains(set_columns, 'create_date'), create_date, DATE '2022-08-03')
               AS create_date,
           TIMESTAMPTZ '2022-08-03 00:00:00+00' AS last_update,
           if(list_contains(set_columns, 'active'), active, NULL) AS active
    FROM change_request
    WHERE kind = 'insert'
)
SELECT *, store_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
          AND address_id IS NOT NULL AND activebool IS NOT NULL AND create_date IS NOT NULL
          AS accepted
FROM completed
