SELECT address_id, array_to_string([
    coalesce(field.replace('\', '\\').replace(chr(9), '\t').replace(chr(10), '\n')
                  .replace(chr(13), '\r'), '\N')
    FOR field IN [address_id::VARCHAR, address, address2, district, city_id::VARCHAR, postal_code,
                  phone, (last_update AT TIME ZONE 'UTC')::VARCHAR || '+00']], chr(9)) AS line
FROM address
