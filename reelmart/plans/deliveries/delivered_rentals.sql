SELECT line_id, v[1]::BIGINT AS rental_id, v[2]::TIMESTAMPTZ AS rental_date,
       v[3]::BIGINT AS inventory_id, v[4]::BIGINT AS customer_id, v[5]::TIMESTAMPTZ AS return_date,
       v[6]::BIGINT AS staff_id, v[7]::TIMESTAMPTZ AS last_update
FROM {{ sound_lines }}
WHERE table_name = 'rental'
