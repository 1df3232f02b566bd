SELECT actor_id, upper(first_name[1]) || lower(first_name[2:])
                 || upper(last_name[1]) || lower(last_name[2:]) AS name
FROM actor
