SELECT * EXCLUDE (return_date) FROM rental WHERE return_date IS NULL
