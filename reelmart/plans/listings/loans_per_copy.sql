SELECT inventory_id, count(*) AS loans, count(return_date) AS "returns" FROM rental GROUP BY ALL
