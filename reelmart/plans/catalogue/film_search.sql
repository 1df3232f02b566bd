WITH terms AS (
    SELECT search_text, len(string_split(search_text, ' ')) AS needed,
           unnest(string_split(lower(search_text), ' ')) AS word
    FROM unnest(['vault alarm', 'ghosts', 'sheriff canyon cattle', 'Stubborn tailor'])
        AS searches (search_text)
), occurrences AS (
    SELECT film_id, title, lower(unnest(
        regexp_extract_all(concat_ws(' ', title, title, description), '[\pL\p{Nd}]+'))) AS word
    FROM film
)
SELECT search_text, film_id, title, count(*) AS score,
       row_number() OVER (PARTITION BY search_text ORDER BY count(*) DESC, film_id) AS place
FROM terms JOIN occurrences USING (word)
GROUP BY search_text, needed, film_id, title
HAVING count(DISTINCT word) = needed
