SELECT * FROM {{ actor_names }}
