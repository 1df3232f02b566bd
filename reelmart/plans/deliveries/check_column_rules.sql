SELECT line_id, column_name,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN column_name = 'release_year' AND TRY_CAST(meant AS INT) NOT BETWEEN 1901 AND 2155
                THEN 'year_range'
            WHEN column_name = 'rating' AND meant NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
                THEN 'rating_list' END AS "rule",
       raw_value
FROM {{ delivered_fields }}
WHERE table_name = 'film' AND "rule" IS NOT NULL
