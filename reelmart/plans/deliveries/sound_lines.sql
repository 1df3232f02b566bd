SELECT line_id, file_name, table_name, list(meant ORDER BY place) AS v
FROM {{ delivered_fields }}
GROUP BY ALL
HAVING count(fault) = 0
