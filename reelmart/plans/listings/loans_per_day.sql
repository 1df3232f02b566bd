SELECT days.*, count(rental_id) AS loans
FROM {{ dim_dates }} days LEFT JOIN {{ loan_date_keys }} ON rental_date_id = date_id
GROUP BY ALL
