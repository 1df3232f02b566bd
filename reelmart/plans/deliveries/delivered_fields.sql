-- Every field of the lines with the right number of fields: its decoded text and its fault.
WITH split AS (
    SELECT line_id, file_name, table_name, generate_subscripts(fields, 1) AS place,
           unnest(layout) AS declared, unnest(fields) AS raw_value
    FROM {{ delivered_lines }}
    WHERE len(fields) = len(layout)
), decoded AS (
    SELECT *, split_part(declared, ':', 1) AS column_name,
           rtrim(split_part(declared, ':', 2), '?') AS kind,
           CASE WHEN raw_value <> '\N' THEN coalesce(array_to_string(
               [CASE piece WHEN '\\' THEN '\' WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10)
                           WHEN '\r' THEN chr(13) ELSE piece END
                FOR piece IN regexp_extract_all(raw_value, '\\[\\tnr]?|[^\\]+')], ''), '')
           END AS meant
    FROM split
), tested AS (
    SELECT *,
           CASE
               WHEN kind = 'text' THEN true
               WHEN kind LIKE '%int' THEN regexp_full_match(meant, '-?[0-9]+')
               WHEN kind LIKE 'decimal%' THEN regexp_full_match(meant, '-?[0-9]+(\.[0-9]{1,2})?')
               WHEN kind = 'boolean' THEN meant IN ('t', 'f')
               WHEN kind = 'list' THEN
                   regexp_full_match(
                       regexp_replace(meant, '"([^"\\]|\\["\\])*"', '""', 'g'),
                       '\{((""|[^\s\v,{}"\\]+)(,(""|[^\s\v,{}"\\]+))*)?\}')
                   AND len([1 FOR element IN regexp_extract_all(meant, '"([^"\\]|\\.)*"|[^,{}]+')
                            IF lower(element) = 'null' AND element <> 'NULL']) = 0
               ELSE regexp_full_match(meant, '\d{4}-\d\d-\d\d' || if(kind = 'date', '',
                        ' ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?[+-](0\d|1[0-5])'))
                    AND meant[:4] <> '0000' AND TRY_CAST(meant[:10] AS DATE) IS NOT NULL
           END AS well_formed,
           CASE kind
               WHEN 'bigint' THEN TRY_CAST(meant AS BIGINT) IS NULL
               WHEN 'int' THEN TRY_CAST(meant AS INT) IS NULL
               WHEN 'smallint' THEN TRY_CAST(meant AS SMALLINT) IS NULL
               WHEN 'decimal4' THEN TRY_CAST(meant AS DECIMAL(4, 2)) IS NULL
               WHEN 'decimal5' THEN TRY_CAST(meant AS DECIMAL(5, 2)) IS NULL
           END AS too_large
    FROM decoded
)
SELECT line_id, file_name, table_name, place, column_name, raw_value, meant,
       CASE WHEN meant IS NULL THEN if(declared LIKE '%?', NULL, 'not_null')
            WHEN NOT well_formed THEN 'type'
            WHEN too_large THEN 'width' END AS fault
FROM tested
