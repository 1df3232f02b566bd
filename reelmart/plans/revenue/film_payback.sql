WITH stock AS (
    SELECT film_id, count(inventory_id) AS copies,
           count(inventory_id) FILTER (inventory_id NOT IN (SELECT inventory_id FROM rental))
               AS idle_copies,
           (count(inventory_id) * any_value(replacement_cost))::DECIMAL(18, 2) AS stock_cost
    FROM film LEFT JOIN inventory USING (film_id)
    GROUP BY film_id
), takings AS (
    SELECT film_id, amount, (payment_date AT TIME ZONE 'UTC')::DATE AS fdate,
           sum(amount) OVER (PARTITION BY film_id ORDER BY fdate) AS by_end_of_day
    FROM {{ copy_payments }}
)
SELECT film_id, copies, idle_copies, stock_cost,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_sales,
       min(fdate) FILTER (by_end_of_day >= stock_cost) AS payback_date
FROM stock LEFT JOIN takings USING (film_id)
GROUP BY ALL
