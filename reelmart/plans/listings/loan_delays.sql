SELECT rental_id, overdue // 1000000 AS seconds_late FROM {{ priced_rentals }}
