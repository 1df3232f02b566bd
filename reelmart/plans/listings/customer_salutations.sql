SELECT customer_id,
       array_to_string(
           [if(regexp_matches(run, '\pL'), upper(run[1]) || lower(run[2:]), run)
            FOR run IN regexp_extract_all(first_name || ' ' || last_name, '\pL+|\PL+')],
           ''
       ) AS name
FROM customer_account
