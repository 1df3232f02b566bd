SELECT * REPLACE (
    nullif(title, '') AS title, nullif(description, '') AS description,
    nullif(category, '') AS category, nullif("language", '') AS "language",
    nullif(rating, '') AS rating, nullif(fulltext, '') AS fulltext
)
FROM {{ dim_films }}
