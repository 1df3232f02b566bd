SELECT line_id, v[1]::BIGINT AS film_id, v[2] AS title, v[3] AS description,
       v[4]::INT AS release_year, v[5]::BIGINT AS language_id, v[6]::BIGINT AS original_language_id,
       v[7]::SMALLINT AS rental_duration, v[8]::DECIMAL(4, 2) AS rental_rate,
       v[9]::SMALLINT AS length, v[10]::DECIMAL(5, 2) AS replacement_cost, v[11] AS rating,
       v[12]::TIMESTAMPTZ AS last_update,
       [if(element[1] = '"', regexp_replace(element[2:-2], '\\(.)', '\1', 'g'),
           nullif(element, 'NULL'))
        FOR element IN regexp_extract_all(v[13], '"([^"\\]|\\.)*"|[^,{}]+')] AS special_features,
       v[14] AS fulltext
FROM {{ sound_lines }}
WHERE table_name = 'film'
