WITH columns_as_lists AS (
    SELECT 'address' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0" FROM address) ON *)
    UNION ALL
    SELECT 'customer_account', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0"
                   FROM customer_account) ON *)
    UNION ALL
    SELECT 'film', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0" FROM film) ON *)
)
SELECT table_name, name AS column_name, len(value) AS row_count,
       len([1 FOR cell IN value IF cell IS NULL]) AS null_count,
       len([1 FOR cell IN value IF cell = '']) AS empty_count,
       list_unique([cell FOR cell IN value IF cell <> ''])::BIGINT AS distinct_count,
       CASE distinct_count WHEN 0 THEN 'no_values' WHEN 1 THEN 'constant' ELSE 'varied' END
           AS verdict
FROM columns_as_lists
WHERE name <> 'special_features'
