WITH credited AS (
    SELECT p.amount, p.payment_date, coalesce((
        SELECT arg_max(m.store_id, (m.changed_at, m.change_id)) FROM change_request m
        WHERE m.kind = 'update' AND list_contains(m.set_columns, 'store_id')
          AND m.store_id IS NOT NULL
          AND m.customer_id = c.customer_id AND m.changed_at <= p.payment_date
    ), c.store_id) AS store_id
    FROM payment p LEFT JOIN customer_account c ON c.customer_id = p.customer_id
)
SELECT store_id, strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') AS payment_month,
       count(*) AS payments, sum(amount)::DECIMAL(18, 2) AS total_sales
FROM credited
GROUP BY ALL
