WITH moments AS (
    SELECT customer_id,
           unnest(generate_series(DATE '2022-01-01', DATE '2022-08-01', INTERVAL 1 MONTH)) AS moment
    FROM customer_account
), so_far AS (
    SELECT *,
           (SELECT coalesce(sum(rental_rate) + (sum(overdue) // 86400000000)::BIGINT, 0)
            FROM {{ priced_rentals }} r
            WHERE r.customer_id = m.customer_id AND rental_date AT TIME ZONE 'UTC' < moment
           ) AS charged,
           (SELECT coalesce(sum(amount), 0) FROM payment p
            WHERE p.customer_id = m.customer_id AND payment_date AT TIME ZONE 'UTC' < moment
           ) AS received
    FROM moments m
)
SELECT o.customer_id, last_day(o.moment) AS month_end,
       (o.charged - o.received)::DECIMAL(18, 2) AS opening_balance,
       (c.charged - o.charged)::DECIMAL(18, 2) AS charges,
       (c.received - o.received)::DECIMAL(18, 2) AS paid,
       (c.charged - c.received)::DECIMAL(18, 2) AS closing_balance
FROM so_far o
JOIN so_far c ON c.customer_id = o.customer_id AND c.moment = o.moment + INTERVAL 1 MONTH
