SELECT film_id, array_to_string([
    coalesce(field.replace('\', '\\').replace(chr(9), '\t').replace(chr(10), '\n')
                  .replace(chr(13), '\r'), '\N')
    FOR field IN [film_id::VARCHAR, title, description, release_year::VARCHAR, language_id::VARCHAR,
                  original_language_id::VARCHAR, rental_duration::VARCHAR, rental_rate::VARCHAR,
                  length::VARCHAR, replacement_cost::VARCHAR, rating,
                  (last_update AT TIME ZONE 'UTC')::VARCHAR || '+00', as_text, fulltext]
], chr(9)) AS line
FROM film JOIN {{ feature_lists }} USING (film_id)
