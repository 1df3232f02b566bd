-- Applies each customer's unrefused updates one after another.
WITH RECURSIVE updates AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS step
    FROM change_request
    WHERE kind = 'update' AND NOT list_has_any(set_columns, [
        if(store_id IS NULL, 'store_id', NULL), if(first_name IS NULL, 'first_name', NULL),
        if(last_name IS NULL, 'last_name', NULL), if(address_id IS NULL, 'address_id', NULL),
        if(activebool IS NULL, 'activebool', NULL), if(create_date IS NULL, 'create_date', NULL)])
), states AS (
    SELECT *, NULL::TIMESTAMPTZ AS last_changed, 0::BIGINT AS step FROM customer_account
    UNION ALL
    SELECT s.customer_id,
           if(list_contains(u.set_columns, 'store_id'), u.store_id, s.store_id),
           if(list_contains(u.set_columns, 'first_name'), u.first_name, s.first_name),
           if(list_contains(u.set_columns, 'last_name'), u.last_name, s.last_name),
           if(list_contains(u.set_columns, 'email'), u.email, s.email),
           if(list_contains(u.set_columns, 'address_id'), u.address_id, s.address_id),
           if(list_contains(u.set_columns, 'activebool'), u.activebool, s.activebool),
           if(list_contains(u.set_columns, 'create_date'), u.create_date, s.create_date),
           s.last_update,
           if(list_contains(u.set_columns, 'active'), u.active, s.active),
           u.changed_at, u.step
    FROM states s JOIN updates u ON u.customer_id = s.customer_id AND u.step = s.step + 1
)
SELECT * EXCLUDE (step) FROM states
QUALIFY step = max(step) OVER (PARTITION BY customer_id)
