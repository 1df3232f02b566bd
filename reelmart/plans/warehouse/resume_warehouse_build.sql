-- A build that is not stopped, so that its first run writes every table.
SELECT 'dim_dates' AS table_name, 1 AS step, 1 AS built_in_run, count(*) AS row_count
FROM {{ dim_dates }}
UNION ALL SELECT 'dim_inventory', 2, 1, count(*) FROM {{ dim_inventory }}
UNION ALL SELECT 'dim_staff', 3, 1, count(*) FROM {{ dim_staff }}
UNION ALL SELECT 'dim_customer', 4, 1, count(*) FROM {{ dim_customer }}
UNION ALL SELECT 'dim_films', 5, 1, count(*) FROM {{ dim_films }}
UNION ALL SELECT 'fact_rental', 6, 1, count(*) FROM {{ fact_rental }}
UNION ALL SELECT 'fact_payment', 7, 1, count(*) FROM {{ fact_payment }}
