SELECT address_id, zip, phone FROM {{ cleaned_addresses }}
