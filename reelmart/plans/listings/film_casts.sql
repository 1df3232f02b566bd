SELECT * FROM {{ cast_names }}
