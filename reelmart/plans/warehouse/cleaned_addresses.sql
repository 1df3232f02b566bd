SELECT address_id, address, if(district = '', 'No district', district) AS district, city, country,
       CASE WHEN regexp_full_match(postal_code, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(postal_code AS BIGINT) END AS zip,
       CASE WHEN regexp_full_match(phone, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(phone AS BIGINT) END AS phone
FROM {{ located_addresses }}
