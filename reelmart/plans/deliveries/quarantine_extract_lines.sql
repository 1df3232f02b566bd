WITH first_faults AS (
    SELECT line_id, arg_min(fault, place) AS fault, arg_min(column_name, place) AS column_name
    FROM {{ delivered_fields }}
    WHERE fault IS NOT NULL
    GROUP BY line_id
)
SELECT line_id, file_name,
       CASE WHEN table_name IS NULL THEN 'unknown_file'
            WHEN len(fields) <> len(layout) THEN 'field_count'
            WHEN fault = 'not_null' THEN 'missing_value'
            WHEN fault IS NOT NULL THEN 'bad_value' END AS reason,
       column_name, line
FROM {{ delivered_lines }} LEFT JOIN first_faults USING (line_id)
WHERE reason IS NOT NULL
