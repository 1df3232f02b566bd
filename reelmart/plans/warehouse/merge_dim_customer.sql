WITH sent AS (
    SELECT * EXCLUDE (line_id) FROM {{ delivered_customers }}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY last_update DESC NULLS LAST, line_id DESC
    ) = 1
), merged AS (
    SELECT * FROM sent
    UNION ALL
    SELECT * FROM customer_account ANTI JOIN sent USING (customer_id)
)
SELECT customer_id, store_id, first_name, last_name, email, active,
       address, district, city, country, zip, phone
FROM merged LEFT JOIN {{ cleaned_addresses }} USING (address_id)
