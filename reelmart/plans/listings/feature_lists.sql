SELECT film_id, special_features,
       CASE WHEN special_features IS NOT NULL THEN '{' || coalesce(array_to_string([
           CASE WHEN feature IS NULL THEN 'NULL'
                WHEN lower(feature) IN ('', 'null') OR regexp_matches(feature, '[\s\v,{}"\\]')
                    THEN '"' || regexp_replace(feature, '["\\]', '\\\0', 'g') || '"'
                ELSE feature END
           FOR feature IN special_features], ','), '') || '}' END AS as_text
FROM film
