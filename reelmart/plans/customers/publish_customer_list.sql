SELECT id, name, nullif(address, '') AS address, nullif("zip code", '') AS "zip code",
       nullif(phone, '') AS phone, nullif(city, '') AS city, nullif(country, '') AS country,
       nullif(notes, '') AS notes, sid
FROM {{ customer_list }}
