SELECT line_id, v[1]::BIGINT AS customer_id, v[2]::BIGINT AS store_id, v[3] AS first_name,
       v[4] AS last_name, v[5] AS email, v[6]::BIGINT AS address_id, v[7] = 't' AS activebool,
       v[8]::DATE AS create_date, v[9]::TIMESTAMPTZ AS last_update, v[10]::INT AS active
FROM {{ sound_lines }}
WHERE table_name = 'customer'
