WITH instants AS (
    SELECT customer_id, NULL::TIMESTAMPTZ AS since FROM customer_account
    UNION
    SELECT customer_id, changed_at FROM change_request WHERE kind = 'update'
), states AS (
    SELECT c.customer_id, i.since,
           coalesce((
               SELECT arg_max(r.store_id, (r.changed_at, r.change_id)) FROM change_request r
               WHERE r.kind = 'update' AND r.customer_id = c.customer_id AND r.changed_at <= i.since
                 AND list_contains(r.set_columns, 'store_id') AND r.store_id IS NOT NULL
           ), c.store_id) AS store_id,
           coalesce((
               SELECT arg_max(r.address_id, (r.changed_at, r.change_id)) FROM change_request r
               WHERE r.kind = 'update' AND r.customer_id = c.customer_id AND r.changed_at <= i.since
                 AND list_contains(r.set_columns, 'address_id') AND r.address_id IS NOT NULL
           ), c.address_id) AS address_id
    FROM customer_account c JOIN instants i USING (customer_id)
), changes AS (
    SELECT * FROM states
    QUALIFY [store_id, address_id] IS DISTINCT FROM
            lag([store_id, address_id]) OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_order)::INT AS "version", store_id, address_id,
       since AS valid_from, lead(since) OVER in_order AS valid_to,
       lead(since) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY since NULLS FIRST)
