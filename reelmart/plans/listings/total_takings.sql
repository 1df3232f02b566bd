SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2) AS takings FROM payment
