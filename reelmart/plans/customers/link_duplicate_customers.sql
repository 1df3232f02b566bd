WITH RECURSIVE contacts AS (
    SELECT customer_id, unnest([
        'email ' || nullif(lower(trim(email, ' ')), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM customer_account LEFT JOIN address USING (address_id)
), reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM customer_account
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN contacts a ON a.customer_id = r.other_id JOIN contacts b USING (contact)
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
