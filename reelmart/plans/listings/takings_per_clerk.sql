SELECT staff_id, sum(amount)::DECIMAL(18, 2) AS takings FROM payment GROUP BY staff_id
