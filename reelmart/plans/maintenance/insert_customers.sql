SELECT *, NULL::BIGINT AS change_id FROM customer_account
UNION ALL BY NAME
SELECT * EXCLUDE (accepted)
FROM {{ apply_defaults }} JOIN {{ assign_surrogate_keys }} USING (change_id)
WHERE accepted
  AND store_id IN (SELECT lookup_id FROM lookup WHERE kind = 'store')
  AND address_id IN (SELECT address_id FROM address)
